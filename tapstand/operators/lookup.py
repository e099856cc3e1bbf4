"""Map the values of multiple columns through a single materialized lookup table of any size."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tapstand.functions import (
    column,
    literal_array,
    look_up_each,
    quote,
    quoted,
    text_array,
)
from tapstand.operators.joins import join_skewed
from tapstand.operators.ordering import top_rows
from tapstand.session import run_concurrently
from tapstand.sources.scratch import get_broadcast_threshold, row_size_sql

# Optional column of a materialized table that holds a unique numeric ID for each row.
ROW_KEY = "_row_key"

# Maximum count (per column) and byte length of the values inlined into the query plan.
_INLINE_VALUES = 64
_INLINE_VALUE_BYTES = 4096

# At this digest length, a trillion value combinations have a collision probability of 1e-15.
_COMBINATION_BYTES = 16


class Lookup:
    """A materialized lookup table keyed by ``column_name`` and ``value``, with ``n_rows`` counts.

    Size statistics are collected once, and each column then uses the cheapest safe strategy:

    * low-cardinality columns use an inline lookup expression, which needs no join;
    * columns are broadcast, smallest first, until their total size reaches the broadcast threshold;
    * the rest are unpivoted into narrow rows and shuffle-joined, with hot keys salted.
      The wide rows are shuffled only once, regardless of the number of columns.

    The shuffle strategy scans its input more than once, so the input should be file-backed. Results
    are joined back on ``ROW_KEY`` if present, and otherwise on a much longer digest.

    If ``column_sizes`` was observed while writing the table, pass it as ``sizes`` to skip a scan.
    """

    def __init__(self, table: DataFrame, sizes: Sequence[Row] | None = None):
        self.table = table
        sizes_df = table.groupBy("column_name").agg(
            count("*").alias("n_values"),
            expr(f"sum({row_size_sql(table.schema)}) AS n_bytes"),
        )
        inlinable = table.filter(octet_length("value") <= _INLINE_VALUE_BYTES)
        frequent = top_rows(
            inlinable, [desc("n_rows"), "value"], _INLINE_VALUES, ["column_name"]
        )
        actions = {
            "sizes": lambda: sizes or sizes_df.collect(),
            "top": frequent.collect,
        }
        stats = run_concurrently(table.sparkSession, actions)

        self._frequent: dict[str, list[Row]] = defaultdict(list)
        for entry in sorted(stats["top"], key=lambda row: row.place):
            self._frequent[entry.column_name].append(entry)

        self._broadcast: set[str] = set()
        self._shuffled: set[str] = set()
        remaining_bytes = get_broadcast_threshold(table.sparkSession)
        for name, n_values, n_bytes in sorted(
            stats["sizes"], key=lambda row: row.n_bytes
        ):
            if n_values > len(self._frequent[name]):
                remaining_bytes -= n_bytes
                (self._broadcast if remaining_bytes >= 0 else self._shuffled).add(name)

    def translate(
        self, df: DataFrame, cols: Sequence[str], target: str, source: str = "value"
    ) -> DataFrame:
        """Map the values in ``cols`` from ``source`` to ``target``, or to null if unmatched."""
        inline, broadcast, shuffled = self._routes(cols)
        if not shuffled:
            result = _unpack(
                df.withColumn("_found", self._inline(inline, source, target)), inline
            )
            return self._by_broadcast(result, broadcast, source, target).select(
                quoted(df.columns)
            )
        narrow_df = self.translate_narrowly(df, cols, target, source)
        return self.widen(narrow_df, cols, target).select(quoted(df.columns))

    def translate_narrowly(
        self, df: DataFrame, cols: Sequence[str], target: str, source: str = "value"
    ) -> DataFrame:
        """Run the lookups and joins of ``translate``, returning rows for ``widen`` to decode."""
        inline, broadcast, shuffled = self._routes(cols)
        dtype = self.table.schema[target].dataType

        # Minimize row size during the shuffle. Inline values are encoded as one-byte codes, and
        # broadcast columns are mapped before the shuffle only if the target type is numeric.
        codes = {
            c: {str(r[source]): i for i, r in enumerate(self._frequent[c])}
            for c in inline
        }
        pre_cols, post_cols = (
            (broadcast, []) if isinstance(dtype, NumericType) else ([], broadcast)
        )
        result = df.withColumn("_places", look_up_each(codes, "tinyint")).drop(*inline)
        result = self._by_broadcast(result, pre_cols, source, target)
        if shuffled:
            result = self._by_shuffle(result, df, shuffled, source, target)
        return self._by_broadcast(result, post_cols, source, target)

    def widen(
        self, narrow_df: DataFrame, cols: Sequence[str], target: str
    ) -> DataFrame:
        """Decode the inline columns encoded by ``translate_narrowly`` and append them last."""
        inline, *_ = self._routes(cols)
        dtype = self.table.schema[target].dataType
        decoded_cols = {
            name: get(
                literal_array(
                    [row[target] for row in self._frequent[name]], dtype.simpleString()
                ),
                col("_places")[index].cast("int"),
            )
            for index, name in enumerate(inline)
        }
        return narrow_df.withColumns(decoded_cols).drop("_places")

    def _routes(self, cols: Sequence[str]) -> tuple[list[str], list[str], list[str]]:
        broadcast = [name for name in cols if name in self._broadcast]
        shuffled = [name for name in cols if name in self._shuffled]
        return (
            [name for name in cols if name not in broadcast + shuffled],
            broadcast,
            shuffled,
        )

    def _inline(self, cols: list[str], source: str, target: str) -> Column:
        mappings = {
            c: {str(row[source]): row[target] for row in self._frequent[c]}
            for c in cols
        }
        return look_up_each(mappings, dict(self.table.dtypes)[target])

    def _by_broadcast(
        self, df: DataFrame, cols: list[str], source: str, target: str
    ) -> DataFrame:
        """Map ``cols`` with joins that share a right side, so Spark broadcasts it only once."""
        if not cols:
            return df
        entries = F.broadcast(self._entries(cols, source, target))
        for index, name in enumerate(cols):
            keyed = df.withColumn("_cell", _lookup_key(lit(index), column(name))).drop(
                name
            )
            df = (
                keyed.join(entries, "_cell", "left")
                .drop("_cell")
                .withColumnRenamed("_to", name)
            )
        return df

    def _by_shuffle(
        self,
        df: DataFrame,
        original_df: DataFrame,
        cols: list[str],
        source: str,
        target: str,
    ) -> DataFrame:
        entries = self._entries(cols, source, target)
        hot_keys = [
            f"{i}:{row[source]}"
            for i, c in enumerate(cols)
            for row in self._frequent[c]
        ]
        hot_df = df.sparkSession.range(1).select(
            explode(literal_array(hot_keys)).alias("_cell")
        )
        if len(cols) == 1:
            keyed = df.withColumn("_cell", _lookup_key(lit(0), column(cols[0]))).drop(
                *cols
            )
            joined = join_skewed(
                keyed, entries, ["_cell"], "left", _row_hash(keyed), hot_df
            )
            return joined.withColumnRenamed("_to", cols[0])

        # Rows with equal values in these columns get the same results, so no unique key is needed.
        digest = unhex(sha2(to_json(text_array(cols)), 256))
        digest = substring(digest, 1, _COMBINATION_BYTES)
        join_key = (col(ROW_KEY) if ROW_KEY in df.columns else digest).alias(
            "_combination"
        )
        cells = original_df.select(join_key, posexplode(text_array(cols)))
        cells = cells.select(
            "_combination", _lookup_key(col("pos"), col("col")).alias("_cell")
        )
        matched = join_skewed(
            cells, entries, ["_cell"], "inner", col("_combination"), hot_df
        )
        col_index = substring_index("_cell", ":", 1)
        target_values = [
            F.max(when(col_index == str(i), col("_to"))) for i in range(len(cols))
        ]
        mapped = matched.groupBy("_combination").agg(
            array(*target_values).alias("_found")
        )
        keyed = df.select("*", join_key).drop(*cols)
        return _unpack(
            join_skewed(keyed, mapped, ["_combination"], "left", _row_hash(keyed)), cols
        )

    def _entries(self, cols: list[str], source: str, target: str) -> DataFrame:
        col_index = array_position(literal_array(cols), col("column_name")) - 1
        entries = self.table.filter(col("column_name").isin(cols))
        return entries.select(_lookup_key(col_index, col(source)), target).toDF(
            "_cell", "_to"
        )


def column_sizes(table: DataFrame, cols: Sequence[str]) -> Column:
    """Build an aggregate of ``n_values`` and ``n_bytes`` for each of ``cols`` in a lookup table."""

    def size_stats(name: str) -> Column:
        entry_bytes = when(col("column_name") == name, expr(row_size_sql(table.schema)))
        return struct(
            lit(name).alias("column_name"),
            count(entry_bytes).alias("n_values"),
            coalesce(F.sum(entry_bytes), lit(0)).alias("n_bytes"),
        )

    return array(*map(size_stats, cols))


def _lookup_key(col_index: Column, value: Column) -> Column:
    return concat(col_index.cast("string"), lit(":"), value.cast("string"))


def _row_hash(df: DataFrame) -> Column:
    hash_cols = [
        f.name for f in df.schema if isinstance(f.dataType, NumericType | StringType)
    ]
    return expr(f"xxhash64({', '.join(['0', *quoted(hash_cols)])})")


def _unpack(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    select_exprs = [
        f"_found[{index}] AS {quote(name)}" for index, name in enumerate(cols)
    ]
    return df.drop(*cols).selectExpr("*", *select_exprs).drop("_found")
