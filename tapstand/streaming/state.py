"""Track per-key state across micro-batches, at a cost proportional to new data, not history.

State is held in streaming aggregations, so duplicate keys are combined before the shuffle and each
batch reads and writes state only for its own keys. An aggregation does not track what it has
emitted, so each batch records that in a ``receipt`` table, which the next batch merges back into
the state along with its input. Nothing depends on event time or processing time.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from tapstand.functions import column, quoted
from tapstand.operators.weights import WEIGHT
from tapstand.sources.outputs import StagedVersion, Output
from tapstand.streaming.runner import BatchWriter, publish_batches, read_output_stream

_RECEIPT = "receipt"


def publish_deduplicated(
    streams: Sequence[DataFrame],
    key: str,
    output: Output,
    name: str,
    on_append: BatchWriter | None = None,
) -> None:
    """Deduplicate and inner-join the streams on ``key``, appending each key to ``name`` once.

    Within a stream, rows with the same key must be identical. A single stream is only deduplicated.
    ``on_append`` receives the rows appended by each batch. The next batch clears their payload from
    the state and retains only the key, which is enough to detect late duplicates.
    """
    payload_cols = [f"_row{i}" for i in range(len(streams))]
    keyed_streams = [
        stream.select(
            column(key), struct(*quoted(stream.drop(key).columns)).alias(payload_col)
        )
        for payload_col, stream in zip(payload_cols, streams)
    ]
    emitted_keys = read_output_stream(
        output, _RECEIPT, streams[0].select(column(key)).schema
    )

    def aggregate_pending_payload(payload_col: str) -> Column:
        # A receipt acts as a tombstone: its null payload permanently outranks any data row.
        priority = when(col("_emitted"), 2).when(col(payload_col).isNotNull(), 1)
        return max_by(payload_col, priority).alias(payload_col)

    matched_stream = (
        _union_streams([*keyed_streams, emitted_keys.withColumn("_emitted", lit(True))])
        .groupBy(column(key))
        .agg(*map(aggregate_pending_payload, payload_cols))
        .dropna(subset=payload_cols)
        .select(column(key), *[f"{payload_col}.*" for payload_col in payload_cols])
    )

    def write_batch(batch_df: DataFrame, staged_version: StagedVersion) -> None:
        appended_df = staged_version.write(name, batch_df)
        _write_receipt(appended_df.select(column(key)), staged_version)
        if on_append:
            on_append(appended_df, staged_version)

    publish_batches(matched_stream, output, write_batch)


def publish_latest(
    stream: DataFrame,
    key: str,
    order_cols: Sequence[str],
    output: Output,
    write_batch: BatchWriter,
) -> None:
    """Track the latest row per key, ordered by ``order_cols``, and publish a changelog.

    ``write_batch`` receives new latest rows with weight 1 and retractions of superseded rows with
    weight -1, so any count over the latest rows can be maintained by adding the weighted changes.
    """
    fields = quoted([*order_cols, *stream.drop(key, *order_cols).columns])
    keyed_stream = stream.select(column(key), struct(*fields).alias("_latest"))
    emitted_rows = read_output_stream(
        output, _RECEIPT, keyed_stream.schema
    ).withColumnRenamed("_latest", "_counted")
    change_stream = (
        _union_streams([keyed_stream, emitted_rows])
        .groupBy(column(key))
        .agg(F.max("_latest").alias("_latest"), F.max("_counted").alias("_counted"))
        .filter("NOT _latest <=> _counted")
    )

    def write_changes(batch_df: DataFrame, staged_version: StagedVersion) -> None:
        changes_df = staged_version.write("changes", batch_df)
        _write_receipt(changes_df.drop("_counted"), staged_version)
        unpivot_sql = f"stack(2, _latest, 1L, _counted, -1L) AS (_row, {WEIGHT})"
        weighted_df = changes_df.select(column(key), expr(unpivot_sql)).filter(
            "_row IS NOT NULL"
        )
        write_batch(weighted_df.select(column(key), "_row.*", WEIGHT), staged_version)

    publish_batches(change_stream, output, write_changes)


def update_running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    name: str,
    output: Output,
    staged_version: StagedVersion,
) -> DataFrame:
    """Add a batch's counts to the current totals by key, and write them to the table ``name``."""
    current_version = output.current()
    if current_version is None:
        return staged_version.write(name, counts)
    combined_df = current_version.read(name, counts.schema).unionByName(counts)
    sum_exprs = [F.sum(column(c)).alias(c) for c in counts.columns if c not in keys]
    return staged_version.write(name, combined_df.groupBy(quoted(keys)).agg(*sum_exprs))


def _union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def _write_receipt(emitted_df: DataFrame, staged_version: StagedVersion) -> None:
    # Even an empty file would trigger another batch, so the query would never finish.
    if not emitted_df.isEmpty():
        staged_version.write(_RECEIPT, emitted_df)
