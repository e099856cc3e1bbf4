"""Tests that joins against large lookup tables shuffle as few bytes per row as possible."""

import pytest
from pyspark.sql.functions import col, expr, lit, pmod

from tapstand.operators import encoding
from tapstand.operators.lookup import ROW_KEY
from tapstand.operators.packing import Packing
from tapstand.operators.target_encoding import TargetEncoder
from tapstand.plans.inputs import WaterPoints
from tapstand.session import temporary_settings
from tapstand.sources.scratch import BROADCAST_BYTES_KEY, scratch_table
from tests.sample_tables import form, label, write_tables
from tests.support import rows, table

N_ROWS = 3000


@pytest.fixture
def names(spark, as_if_large):
    """Yield a DataFrame with four string columns of varying cardinality.

    The vocabularies for `name` and `village` exceed the broadcast threshold, the one for `ward`
    fits within it, and `kind` has only three distinct values.
    """
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "20000"}):
        yield spark.range(N_ROWS, numPartitions=2).selectExpr(
            "id",
            "string(id) AS name",
            "string(id DIV 2) AS village",
            "string(id % 100) AS ward",
            "string(id % 3) AS kind",
        )


def measure_shuffle_bytes(df):
    """Return the total uncompressed bytes shuffled while computing the DataFrame."""

    def sum_bytes(node):
        size = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return size + sum(
            sum_bytes(node.children().apply(i)) for i in range(node.children().size())
        )

    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_bytes(replanned_df._jdf.queryExecution().executedPlan())


def measure_shuffle_bytes_per_row(encode, df):
    """Return the marginal shuffle bytes per input row, excluding the lookup table itself."""
    total, half = (
        measure_shuffle_bytes(encode(part)) for part in (df, df.filter("id % 2 = 0"))
    )
    return (total - half) / (N_ROWS / 2)


def test_target_encoding_shuffles_under_500_bytes_per_row(names):
    fold = pmod("id", lit(5))
    classes = {"a": "0", "b": "1", "c": "2"}
    encoder = TargetEncoder(
        names, ["name", "village", "ward"], "kind", classes, fold, 5, 10.0
    )
    assert (
        measure_shuffle_bytes_per_row(lambda df: encoder.transform(df, fold), names)
        < 500
    )


def test_low_cardinality_columns_are_shuffled_as_one_byte_each(names):
    wide_df = names.withColumns(
        {f"kind{n}": expr(f"string(id % {n})") for n in range(2, 22)}
    )
    cols = wide_df.columns[1:]
    vocabulary = encoding.Vocabulary(scratch_table(encoding.fit_ordinal(wide_df, cols)))
    assert (
        measure_shuffle_bytes_per_row(lambda df: vocabulary.encode(df, cols), wide_df)
        < 450
    )
    encoded_df = scratch_table(vocabulary.encode(wide_df, cols))
    assert rows(vocabulary.decode(encoded_df, cols)) == rows(wide_df)


def test_row_key_reduces_shuffle_bytes_without_changing_encoding(names):
    cols = names.columns[1:]
    keyed_df = names.withColumn(ROW_KEY, col("id"))
    vocabulary = encoding.Vocabulary(scratch_table(encoding.fit_ordinal(names, cols)))
    by_key, by_digest = (
        vocabulary.encode(df, cols).drop(ROW_KEY) for df in (keyed_df, names)
    )
    assert rows(by_key) == rows(by_digest)
    assert (
        measure_shuffle_bytes(by_key) < measure_shuffle_bytes(by_digest) - 50 * N_ROWS
    )


def test_compact_label_join_halves_shuffle_bytes(spark, as_if_large, tmp_path):
    tables = {
        "train_values": [form(i % 300, wpt_name=str(i)) for i in range(320)],
        "train_labels": [
            label(i % 290, "functional" if i % 7 else None) for i in range(300)
        ],
    }
    points = WaterPoints(spark, write_tables(tmp_path, tables))
    compact_df = points.merged_compactly()
    baseline_df = points.merged()
    assert (compact_df.dtypes, rows(compact_df)) == (
        baseline_df.dtypes,
        rows(baseline_df),
    )
    assert measure_shuffle_bytes(compact_df) < measure_shuffle_bytes(baseline_df) / 2


def test_packing_round_trips_nulls_and_unseen_values(spark):
    schema = "id long, `a.b c` string, note string"
    seen = [(1, "x", ""), (2, None, "é")]
    packing = Packing.fit(table(spark, schema, *seen))
    assert packing.usual == {"a.b c": ["x"], "note": ["", "é"]}
    df = table(
        spark,
        schema,
        *seen,
        (3, "y", None),
        (4, "x", "long " * 100),
        (None, None, None),
    )
    for codec in (packing, Packing.fit(df.limit(0)), Packing.fit(df.select("id"))):
        assert rows(codec.unpack(scratch_table(codec.pack(df)))) == rows(df)
