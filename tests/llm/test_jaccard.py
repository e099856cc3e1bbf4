import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapstand.llm import jaccard, jobs
from tapstand.llm.incidence import intersection_sizes, label_components
from tapstand.llm.jaccard import JaccardConfig, drop_near_duplicates, jaccard_join
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, sample
from tests.support import sort_rows, rows, table

SCHEMA = "doc_id long, text string"


def brute_force_join(documents, config=JaccardConfig()):
    sets = {}
    for doc_id, text in documents:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.width, 0) + 1) if words else []
        sets[doc_id] = {tuple(words[start : start + config.width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in sets}
    n_links = dict.fromkeys(sets, 0)
    for (a, left), (b, right) in combinations(sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (key, len(shingles), min(groups[key]), n_links[key])
        for key, shingles in sets.items()
    )


def make_near_duplicates():
    """Generate clusters of near-duplicates by random edits, some with shared boilerplate."""
    rng = random.Random(5)
    boilerplate = generate_text("el", 40).split()
    texts = []
    for cluster, n_words in enumerate([3, 6, 12, 25, 50, 50, 90, 200] * 2):
        versions = [
            generate_text("ka", n_words, cluster).split()
            + boilerplate * (cluster % 3 == 0)
        ]
        for _ in range(rng.choice([1, 6, 40])):
            words = list(rng.choice(versions))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 2)] = ["new"] * rng.randint(0, 2)
            versions.append(words)
        texts += map(" ".join, versions)
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"hand_documents": 2, "block_documents": 4, "common_shingles": 30},
        {"block_shingles": 500, "common_shingles": 0},
        {"width": 2, "percent": 50},
        {"width": 1, "percent": 100},
    ],
)
def test_join_is_exact_across_blocking_configs(spark, changes):
    documents = make_near_duplicates()
    config = replace(JaccardConfig(), **changes)
    df = table(spark, SCHEMA, *documents)
    expected = brute_force_join(documents, config)
    assert rows(jaccard_join(df, rule=config)) == expected
    assert rows(jaccard_join(df, rule=config, count_links=False)) == [
        row[:3] for row in expected
    ]


def test_join_is_exact_without_broadcasts(spark, as_if_large):
    documents = make_near_duplicates()
    config = JaccardConfig(hand_documents=5)
    result = jaccard_join(
        table(spark, SCHEMA, *documents), rule=config, count_links=False
    )
    assert rows(result) == [row[:3] for row in brute_force_join(documents)]


@pytest.fixture
def n_seats(monkeypatch):
    """Record the number of set-to-tile assignments in each ``_multiply`` call."""
    multiply, counts = jaccard._multiply, []

    def multiply_spy(sets, assignments, config):
        counts.append(assignments.selectExpr("explode(tiles)").count())
        return multiply(sets, assignments, config)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    return counts


def test_large_near_duplicate_cluster_has_bounded_replication(spark, n_seats):
    words = generate_text("ka", 120).split()
    variants = [
        " ".join([*words[: i % 120], str(i), *words[i % 120 :]]) for i in range(6000)
    ]
    df = table(spark, SCHEMA, *enumerate([*variants, " ".join(words[:80])]))
    result = jaccard_join(df, rule=JaccardConfig(block_documents=50), count_links=False)
    assert rows(result.groupBy("component_id").count()) == [(0, 6000), (6000, 1)]
    # Multiplying all 120 blocks of one bucket would replicate each document to 120 tiles.
    assert sum(n_seats) < 15 * 6000


def make_boilerplate_docs(unique_word_counts):
    boilerplate = generate_text("el", 104)
    return [
        (i, " ".join([boilerplate, *(f"{i}.{word}" for word in range(n))]))
        for i, n in enumerate(unique_word_counts)
    ]


def test_shared_boilerplate_below_threshold_has_bounded_replication(spark, n_seats):
    df = table(spark, SCHEMA, *make_boilerplate_docs([9, 9, 16, *[20] * 6000]))
    result = jaccard_join(df, rule=JaccardConfig(block_documents=50))
    assert rows(result.filter("n_links > 0")) == [
        (0, 109, 0, 2),
        (1, 109, 0, 2),
        (2, 116, 0, 2),
    ]
    assert sum(n_seats) < 2 * 6000


def test_finds_all_boilerplate_matches_that_meet_threshold(spark):
    documents = make_boilerplate_docs([*range(3, 30)] * 2)
    df = table(spark, SCHEMA, *documents)
    expected = brute_force_join(documents)
    config = JaccardConfig(hand_documents=2, block_documents=5)
    assert rows(jaccard_join(df, rule=config)) == expected
    assert rows(jaccard_join(df, rule=config, count_links=False)) == [
        row[:3] for row in expected
    ]


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [
        " ".join(map(str, range(4 + n_shingles))) for n_shingles in (16, 20, 25, 32)
    ]
    result = jaccard_join(table(spark, SCHEMA, *enumerate(texts)))
    assert rows(result) == [(0, 16, 0, 1), (1, 20, 0, 2), (2, 25, 0, 1), (3, 32, 3, 0)]


def test_normalizes_only_ascii_case_and_whitespace(spark):
    texts = ["A\tb É", " a b\r\nÉ ", "a b é", "a b É"]
    result = jaccard_join(table(spark, SCHEMA, *enumerate(texts))).select(
        "component_id"
    )
    assert rows(result) == [(0,), (0,), (2,), (3,)]


def test_long_texts_are_compared_without_truncation(spark):
    start, middle, end = (" ".join(f"{c}{i}" for i in range(300_000)) for c in "abc")
    texts = [f"{start} {middle}", f"{start} {end}", f"{start} {end} more"]
    result = jaccard_join(table(spark, SCHEMA, *enumerate(texts)))
    assert rows(result) == [(0, 599_996, 0, 0), (1, 599_996, 1, 1), (2, 599_997, 1, 1)]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text("ka", 100)
    expected = [(1, text), (4, None), (5, ""), (None, text), (6, "alone")]
    duplicates = [(1, text), (2, f"{text} more"), (2, f"{text} more"), (6, "alone")]
    schema = f"{SCHEMA}, id string, record string, component_id string"
    documents = table(spark, schema, *[(*row, *"xyz") for row in expected + duplicates])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert rows(deduplicated) == sort_rows((*row, *"xyz") for row in expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, documents):
    assert rows(jaccard_join(table(spark, SCHEMA, *documents))) == brute_force_join(
        documents
    )


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(st.integers(1, 60), st.integers(1, 60), st.sampled_from([1, 30, 5000]))
def test_intersection_sizes_match_dense_matrix_product(n_left, n_right, n_items):
    rng = np.random.default_rng(n_left)
    incidence = rng.random((n_left + n_right, n_items)) < rng.random(n_items) ** 4
    sets = pa.array([np.flatnonzero(row) for row in incidence], pa.list_(pa.int64()))
    expected = incidence[:n_left].astype(int) @ incidence[n_left:].T
    assert (intersection_sizes(sets[:n_left], sets[n_left:]) == expected).all()


def test_shuffled_chain_forms_one_component():
    chain = np.random.default_rng(1).permutation(np.arange(1, 500))
    assert label_components(501, chain[:-1], chain[1:]).tolist() == [0, *[1] * 499, 500]


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force_join(
        sample(small_dir, "documents")[["doc_id", "text"]].values
    )
    result = jobs.near_duplicate_groups(spark, small_dir)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert rows(result) == expected and any(n_links for *_, n_links in expected)
