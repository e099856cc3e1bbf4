import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tapstand.llm.fingerprints import (
    fingerprint_to_hex,
    estimate_jaccard,
    phrases_of,
    with_fingerprints,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support import table, values


def reference_signature(text, size):
    phrases, start = [], 0
    for stop in range(1, len(text) + 1):
        if text[start:stop] not in phrases:
            phrases.append(text[start:stop])
            start = stop
    digests = (xxhash.xxh3_64_digest(phrase.encode())[4:] for phrase in phrases)
    return sorted({int.from_bytes(digest, signed=True) for digest in digests})[:size]


def compute_similarities(spark, *pairs):
    pairs_df = table(
        spark, "id int, a string, b string", *[(i, *p) for i, p in enumerate(pairs)]
    )
    fingerprints_df = with_fingerprints(pairs_df, {"a": "a", "b": "b"})
    return values(
        fingerprints_df.withColumn("near", estimate_jaccard("a", "b")), "near"
    )


def test_each_phrase_is_the_shortest_unseen_prefix():
    assert phrases_of("abracadabra") == {"a", "b", "r", "ac", "ad", "ab", "ra"}
    assert phrases_of("aaaaaaaa") == {"a", "aa", "aaa"}


def test_fingerprints_are_the_smallest_phrase_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text("ka", 300), generate_text("ka", 300)]
    df = table(spark, "id int, text string", *enumerate(texts)).withColumn(
        "print", lit("old")
    )
    actual = values(with_fingerprints(df, {"print": "text"}, size=16), "print")
    assert actual == [reference_signature(text or "", 16) for text in texts]


def test_similarity_approximates_phrase_jaccard_index(spark):
    text = generate_text("ka", 2000)
    pairs = [
        (text, text[:split_at] + generate_text("el", 2000)[split_at:])
        for split_at in range(0, len(text), 1000)
    ]
    phrase_sets = [tuple(map(phrases_of, pair)) for pair in pairs]
    errors = np.subtract(
        compute_similarities(spark, *pairs),
        [len(a & b) / len(a | b) for a, b in phrase_sets],
    )
    assert np.abs(errors).max() < 0.12


def test_similarity_is_exact_for_short_empty_and_null_texts(spark):
    pairs = [("abc", "abd"), ("abc", "abc"), ("abc", ""), (None, "")]
    assert compute_similarities(spark, *pairs) == pytest.approx([0.5, 1, 0, 1])


def test_very_long_texts_are_not_truncated(spark):
    prefix = "a" * 5_000_000
    assert (
        compute_similarities(
            spark,
            (prefix + generate_text("ka", 9000), prefix + generate_text("el", 9000)),
        )[0]
        < 0.5
    )


def test_hex_formatting_and_empty_input(spark):
    assert (
        spark.range(1).select(fingerprint_to_hex(lit([-2, 255]))).first()[0]
        == "fffffffe:ff"
    )
    assert (
        with_fingerprints(table(spark, "text string"), {"print": "text"}).collect()
        == []
    )
