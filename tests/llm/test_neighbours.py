import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tapstand.llm import jobs
from tapstand.llm.hilbert import hilbert_keys
from tapstand.llm.neighbours import CurveSettings, nearest_neighbours
from tests.llm.texts import sample
from tests.support import rows, table

SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours, vectors, queries, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    hits = 0
    for query in queries:
        query_rows = sorted(row[1:] for row in neighbours if row[0] == query)
        ranks, items, scores = map(list, zip(*query_rows))
        exact = vectors @ vectors[query]
        assert ranks == list(range(1, k + 1)) and len(set(items) - {query}) == k
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(exact[items], rel=1e-12)
        )
        exact[query] = -np.inf
        hits += len(set(items) & set(np.argsort(-exact, kind="stable")[:k]))
    return hits / (k * len(queries))


@pytest.mark.parametrize("n_axes, bits", [(2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_are_found_in_narrow_windows_across_segments(spark, any_size):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(150, 24)), 40, 0) + rng.normal(
        0, 0.1, (6000, 24)
    )
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    items = table(spark, SCHEMA, *enumerate(vectors.tolist()))
    settings = CurveSettings(probe_queries=100, segment_values=24 * 500)
    search = nearest_neighbours(
        items, items.filter("vec_id % 20 = 0"), 10, settings=settings
    )
    assert recall(search.neighbours.collect(), vectors, range(0, 6000, 20), 10) >= 0.95
    assert search.reach <= 100 and search.probe_recall >= 0.97


def test_windows_widen_for_unclustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 32)) * rng.lognormal(0, 0.5, (2000, 1))
    items = table(spark, SCHEMA, *enumerate(vectors.tolist()))
    search = nearest_neighbours(items, items.filter("vec_id % 4 = 0"), 5)
    assert recall(search.neighbours.collect(), vectors, range(0, 2000, 4), 5) >= 0.93
    assert search.n_curves == CurveSettings().least_curves


def test_ties_between_duplicate_vectors_are_broken_by_smallest_key(spark):
    items = table(spark, SCHEMA, *[(i, [0.1, 0.7, 0.3]) for i in range(900)])
    result = nearest_neighbours(items, items.filter("vec_id IN (1, 800)"), 2).neighbours
    assert rows(result.drop("score")) == [
        (1, 1, 0),
        (1, 2, 2),
        (800, 1, 0),
        (800, 2, 1),
    ]


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0, 0.0]), (3, [5.0])]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    items = table(
        spark, SCHEMA, *valid, *enumerate(invalid, start=4), (None, [1.0, 1.0])
    )
    items = items.withColumns(
        dict.fromkeys(["id", "vector", "score", "is_query"], lit("x"))
    )
    result = nearest_neighbours(items, items.filter("vec_id != 3"), 20).neighbours
    assert rows(result) == [(1, 1, 3, 5), (1, 2, 2, -3), (2, 1, 1, -3), (2, 2, 3, -15)]


@pytest.mark.parametrize("n_items, n_queries", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_when_no_neighbours_exist(spark, n_items, n_queries):
    df = table(spark, SCHEMA, (1, [1.0, 2.0]))
    result = nearest_neighbours(df.limit(n_items), df.limit(n_queries), 3).neighbours
    assert result.collect() == [] and result.columns == [
        "query_id",
        "rank",
        "item_id",
        "score",
    ]


def test_job_meets_recall_target(spark, large_dir):
    vectors = np.stack(sample(large_dir, "embeddings").sort_values("vec_id").embedding)
    result = jobs.embedding_neighbours(spark, large_dir).collect()
    assert recall(result, vectors.astype(float), range(0, len(vectors), 20), 20) >= 0.95
