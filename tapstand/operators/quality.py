"""Data quality checks: missing values, sentinels, duplicates, rule violations and lossy joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from tapstand.errors import DataCheckError
from tapstand.functions import (
    column,
    floor_divide,
    literal_array,
    percent,
    quote,
    quoted,
)
from tapstand.operators.joins import union_tagged
from tapstand.operators.ordering import number_rows, top_rows
from tapstand.operators.reshape import count_matches, pad_with_null_rows
from tapstand.operators.selection import columns_of_kind, drop_null_keys, nan_to_null
from tapstand.operators.weights import (
    WEIGHT,
    weighted_count,
    data_columns,
    aggregate_weights,
    weight_column,
)

_BITS_PER_WORD = 63
_PACKED_COLUMNS_KEY = "gaps_of"


def missing_predicates(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Return a SQL predicate per column that is true where the value is null or NaN."""
    float_cols = columns_of_kind(df, "floating")
    return {
        name: (
            f"({quote(name)} IS NULL OR isnan({quote(name)}))"
            if name in float_cols
            else f"({quote(name)} IS NULL)"
        )
        for name in cols
    }


def count_missing_per_row(df: DataFrame, cols: Sequence[str]) -> Column:
    """Count the missing values across ``cols`` in each row."""
    return expr(
        " + ".join(
            f"int{predicate}" for predicate in missing_predicates(df, cols).values()
        )
    )


def require_complete(df: DataFrame) -> None:
    """Raise ``DataCheckError`` if any value is missing."""
    # Keep the null check in its own filter so it can be resolved from Parquet footer statistics.
    predicates = [" OR ".join(f"{name} IS NULL" for name in quoted(df.columns))]
    if float_cols := columns_of_kind(df, "floating"):
        predicates.append(" OR ".join(f"isnan({name})" for name in quoted(float_cols)))
    if reduce(DataFrame.union, map(df.filter, predicates)).count():
        (incomplete_cols,) = missing_totals(df).select("columns_with_missing").first()
        raise DataCheckError(f"values are missing in {incomplete_cols}")


def missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_missing`` and ``n_rows`` per group and column.

    Zeros and empty strings are not missing. Rows are aggregated by their missing-value bitmask
    first, so only the distinct bitmasks are exploded into one row per column.
    """
    packed_df = pack_missing_flags(
        df, data_columns(df.drop(*by, *_get_bitmask_columns(df)))
    )
    bitmask_cols = _get_bitmask_columns(packed_df)
    bit_positions = [
        {"column_name": name, "_word": word_index, "_bit": bit}
        for word_index, names in enumerate(bitmask_cols.values())
        for bit, name in enumerate(names)
    ]
    bit_lookup = literal_array(
        bit_positions, "struct<column_name: string, _word: int, _bit: int>"
    )
    exploded_df = aggregate_weights(packed_df, *by, *bitmask_cols).select(
        "*", inline(bit_lookup)
    )
    is_missing = bit_get(array(*bitmask_cols)[F.col("_word")], F.col("_bit")) == 1
    return (
        (
            exploded_df
            if by
            else pad_with_null_rows(
                exploded_df, [entry["column_name"] for entry in bit_positions]
            )
        )
        .groupBy(*quoted(by), "column_name")
        .agg(
            weighted_count(exploded_df).alias("n_rows"),
            weighted_count(exploded_df, is_missing).alias("n_missing"),
        )
    )


def missing_report(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Report the count and percentage of missing values per column, largest first."""
    return rank_missing(missing_counts(df), only_missing)


def rank_missing(counts: DataFrame, only_missing: bool = True) -> DataFrame:
    """Compute ``missing_report`` from a table of ``column_name``, ``n_missing`` and ``n_rows``."""
    report = (counts.filter("n_missing > 0") if only_missing else counts).select(
        "column_name",
        "n_missing",
        percent("n_missing", "n_rows", decimals=2).alias("pct_missing"),
    )
    return number_rows(report, [desc("n_missing"), "column_name"])


def missing_totals(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, incomplete columns and total missing cells."""
    name_if_missing = when(F.col("n_missing") > 0, F.col("column_name"))
    return missing_counts(df).agg(
        F.max("n_rows").alias("n_rows"),
        count(name_if_missing).cast("int").alias("n_columns_with_missing"),
        F.sum("n_missing").alias("n_missing_cells"),
        sort_array(collect_list(name_if_missing)).alias("columns_with_missing"),
    )


def missing_matrix(df: DataFrame, key: str, bucket_size: int = 1000) -> DataFrame:
    """Compute each column's fraction of missing values per key range of width ``bucket_size``."""
    bucket_col = f"{key}_bucket"
    bucketed_df = df.withColumn(bucket_col, floor_divide(key, bucket_size)).drop(key)
    counts = missing_counts(bucketed_df, by=[bucket_col])
    return counts.withColumn("share_missing", F.col("n_missing") / F.col("n_rows"))


def pack_missing_flags(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` with bitmasks holding one bit per column, set where the value is missing.

    ``missing_counts`` and the reports built on it accept the result in place of the original table,
    so an upstream join needs to shuffle only a few bytes per row.
    """
    bitmasks = []
    for word_index, names in enumerate(
        batched(cols, _BITS_PER_WORD), start=len(_get_bitmask_columns(df))
    ):
        predicates = missing_predicates(df, names).values()
        bitmask_sql = " | ".join(
            f"if({predicate}, {1 << bit}L, 0L)"
            for bit, predicate in enumerate(predicates)
        )
        bitmasks.append(
            expr(bitmask_sql).alias(
                f"_gaps{word_index}", metadata={_PACKED_COLUMNS_KEY: names}
            )
        )
    return df.select(*quoted(df.drop(*cols).columns), *bitmasks)


def sentinel_counts(
    df: DataFrame, cols: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Count occurrences of the sentinel value per column, largest first."""
    conditions = {name: _all_equal([name], sentinel) for name in cols}
    counts = count_matches(df, conditions, "column_name").selectExpr(
        "column_name", "n AS n_zero"
    )
    return number_rows(counts, [desc("n_zero"), "column_name"])


def sentinel_overlap(
    df: DataFrame, column_sets: Sequence[Sequence[str]], sentinel: float = 0
) -> DataFrame:
    """Count rows where all columns in a set equal the sentinel, which suggests a common cause."""
    conditions = {"+".join(cols): _all_equal(cols, sentinel) for cols in column_sets}
    counts = count_matches(df, conditions, "column_set")
    return counts.selectExpr("column_set", "n AS n_all_zero", "n_rows")


def sentinel_hotspots(
    df: DataFrame, col: str, by: str, n: int = 5, sentinel: float = 0
) -> DataFrame:
    """Return the ``n`` groups with the most sentinel values in ``col``."""
    sentinel_df = drop_null_keys(df, [by]).filter(column(col) == sentinel)
    return top_rows(
        aggregate_weights(sentinel_df, by).withColumnRenamed(WEIGHT, "n_zero"),
        [desc("n_zero"), by],
        n,
    )


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """Hash ``cols`` with SHA-256, so wide rows can be compared by shuffling only 32 bytes each.

    NaN is normalized to null and -0.0 to 0.0 before hashing.
    """
    float_cols = columns_of_kind(df, "floating")
    values = [
        f"nanvl({quote(c)} + 0.0D, NULL)" if c in float_cols else quote(c) for c in cols
    ]
    string_casts = ", ".join(f"CAST({value} AS STRING)" for value in values)
    return expr(f"unhex(sha2(to_json(array({string_casts})), 256))")


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts.

    The first occurrence of a row is not a duplicate. Rows are compared on ``subset``, which
    defaults to all columns. NaN is treated as null, and nulls compare equal.
    """
    compared_cols = data_columns(df) if subset is None else subset
    return nested_duplicate_counts(df, {"subset": compared_cols}).drop("compared")


def nested_duplicate_counts(
    df: DataFrame, subsets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``duplicate_count`` for each named column set, with its name in ``compared``.

    Each set must be a subset of the previous one, because it re-aggregates the previous result.
    """
    deduped_df = nan_to_null(df).withColumn(WEIGHT, weight_column(df))
    count_cols = [f"_distinct{i}" for i in range(len(subsets))]
    for i, cols in enumerate(subsets.values()):
        sums = [F.sum(name).alias(name) for name in [WEIGHT, *count_cols[:i]]]
        deduped_df = deduped_df.groupBy(quoted(cols)).agg(
            *sums, lit(1).alias(count_cols[i])
        )
    distinct_counts = array(*[coalesce(F.sum(name), lit(0)) for name in count_cols])
    totals = deduped_df.agg(
        weighted_count(deduped_df).alias("n_rows"), distinct_counts.alias("distinct")
    )
    per_subset = explode(map_from_arrays(literal_array(subsets), "distinct"))
    return totals.select(
        "n_rows", per_subset.alias("compared", "n_distinct")
    ).selectExpr(
        "compared", "n_rows", "n_distinct", "n_rows - n_distinct AS n_duplicates"
    )


def rule_violations(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per key and ``rule_name`` whose condition is true. Null is not a violation."""
    violated_rules = array(
        *[when(condition, name) for name, condition in rules.items()]
    )
    exploded_df = df.select(column(key), explode(violated_rules).alias("rule_name"))
    return exploded_df.filter("rule_name IS NOT NULL").distinct()


def join_audit(
    df: DataFrame, labels: DataFrame, test: DataFrame, key: str = "id"
) -> DataFrame:
    """Report unmatched keys and fan-out for a join to ``labels``, and key overlap with ``test``.

    The metrics are derived from row counts per key, so the join itself is never executed.
    """
    null_labels = labels.filter(
        " AND ".join(missing_predicates(labels, labels.drop(key).columns).values())
    )
    tables = {
        "n_values": df,
        "n_labels": labels,
        "n_blank": null_labels,
        "n_test": test,
    }
    keys = union_tagged(
        {name: t.select(quoted([key])) for name, t in tables.items()}, "_table"
    )
    key_counts = keys.groupBy(column(key)).agg(
        *[count_if(F.col("_table") == name).alias(name) for name in tables]
    )
    metrics = {
        "value_rows": "sum(n_values)",
        "label_rows": "sum(n_labels)",
        "value_ids": "count_if(n_values > 0)",
        "label_ids": "count_if(n_labels > 0)",
        "matched_ids": "count_if(n_values > 0 AND n_labels > 0)",
        "unlabelled_ids": "count_if(n_values > 0 AND n_labels = 0)",
        "orphan_label_ids": "count_if(n_values = 0 AND n_labels > 0)",
        "null_status_ids": "count_if(n_values > 0 AND n_blank > 0)",
        "inner_join_rows": "sum(n_values * n_labels)",
        "left_join_rows": "sum(n_values * greatest(n_labels, 1))",
        "ids_also_in_test": "count_if(n_values > 0 AND n_test > 0)",
    }
    return key_counts.selectExpr(
        *[f"coalesce({sql}, 0) AS {name}" for name, sql in metrics.items()]
    )


def _get_bitmask_columns(df: DataFrame) -> dict[str, list[str]]:
    """Map each bitmask column from ``pack_missing_flags`` to its source columns, in bit order."""
    return {
        f.name: f.metadata[_PACKED_COLUMNS_KEY]
        for f in df.schema
        if _PACKED_COLUMNS_KEY in f.metadata
    }


def _all_equal(cols: Sequence[str], value: float) -> Column:
    return reduce(and_, [column(name) == value for name in cols])
