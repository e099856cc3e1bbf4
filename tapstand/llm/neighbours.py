"""Approximate nearest neighbours on shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Items and queries are range-partitioned and sorted along several curves. A query's candidates are
the items within a window around its position on any curve. Candidates are reranked by exact inner
product on the original vectors, and the top results from all windows are merged.

The required window size depends on the data, so it is tuned: a sample of probe queries is solved by
brute force, and the smallest window that meets the target recall is used. Each curve costs a
shuffle of all vectors, so curves are added only when the narrower window offsets that cost.
Clustered embeddings need narrow windows, while unstructured vectors need nearly a full scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tapstand.functions import column
from tapstand.llm.hilbert import Curves, project_to_unit_sphere
from tapstand.operators.joins import join_materialized
from tapstand.operators.ordering import one_per_key, running_totals, top_rows
from tapstand.sources.scratch import scratch_table

_HITS_SCHEMA = "query_id long, item_id long, score double"
_SCORES_PER_BATCH = 1 << 21
_MIN_SEGMENT_ROWS = 1024
# Rounding error in a matrix product varies by position, by less than this fraction of its terms.
_ROUNDING_TOLERANCE = 1e-12
# Shuffling and sorting a vector takes roughly as long as this many inner products.
_PRODUCTS_PER_COPY = 500


@dataclass(frozen=True)
class CurveSettings:
    """Settings for building the index.

    The curves are fitted on ``sample_rows`` items, and the window is tuned on ``probe_queries``
    queries. Between ``least_curves`` and ``n_curves`` curves are searched. A task holds at most
    ``segment_values`` item vector components in memory at a time.
    """

    target_recall: float = 0.97
    n_curves: int = 6
    least_curves: int = 2
    least_reach: int = 64
    sample_rows: int = 4096
    probe_queries: int = 256
    segment_values: int = 1 << 22
    seed: int = 0


class SearchResult(NamedTuple):
    """The neighbours, number of curves searched, window radius (``reach``) and probe recall."""

    neighbours: DataFrame
    n_curves: int
    reach: int
    probe_recall: float


def nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: CurveSettings = CurveSettings(),
) -> SearchResult:
    """Find each query's top ``k`` items by inner product, or all items if there are fewer.

    The output columns are ``query_id``, 1-based ``rank``, ``item_id`` and double-precision
    ``score``. Ties are broken by the smaller key, and a query never matches the item with the same
    integer key.

    Rows are ignored if the key is null, or if the vector is null, all zeros, or contains a null or
    non-finite value. Rows are deduplicated by key. Shorter vectors are zero-padded. Other columns
    are not read.
    """
    inputs = [
        _select_valid_vectors(items, key, vector, False),
        _select_valid_vectors(queries, key, vector, True),
    ]
    points = scratch_table(inputs[0].unionByName(inputs[1]))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    max_norm_expr = F.max(when(~col("is_query"), norm))
    n_dims, max_norm, n_queries, n_points = points.agg(
        F.max(size("vector")), max_norm_expr, count_if("is_query"), count("*")
    ).first()
    if max_norm is None or not n_queries:
        empty_hits = points.selectExpr(
            "id AS query_id", "id AS item_id", "0D AS score"
        ).limit(0)
        return SearchResult(_rank_top_k(empty_hits, k), 0, 0, 1.0)

    positions = scratch_table(
        _compute_curve_positions(points, n_dims, max_norm, settings)
    )
    rank_distances = _measure_neighbour_rank_distances(
        points, positions, k, n_dims, settings
    )
    n_curves, radius = _tune_search_windows(
        rank_distances, k, n_points / n_queries, settings
    )
    selected_positions = positions.withColumn("places", F.slice("places", 1, n_curves))
    indexed_points = join_materialized(points, selected_positions, ["id", "is_query"])
    rows_per_core = (
        n_points * n_curves // points.sparkSession.sparkContext.defaultParallelism
    )
    segment_rows = min(
        max(rows_per_core, _MIN_SEGMENT_ROWS), max(settings.segment_values // n_dims, 1)
    )
    hits = _search_windows(indexed_points, k, n_dims, radius, segment_rows)
    recall = float(np.mean(rank_distances[:, n_curves - 1] <= radius))
    return SearchResult(_rank_top_k(hits.distinct(), k), n_curves, radius, recall)


def _select_valid_vectors(
    df: DataFrame, key: str, vector: str, is_query: bool
) -> DataFrame:
    points = df.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_points = points.filter(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    )
    # Checking for duplicates shuffles only the keys, whereas deduplicating shuffles the vectors.
    if not points.groupBy("id").count().dropna().filter("count > 1").isEmpty():
        valid_points = one_per_key(valid_points, "id", ["vector"])
    return valid_points.withColumn("is_query", lit(is_query))


def _draw(points: DataFrame, n_rows: int) -> pa.Table:
    return points.orderBy(xxhash64("id"), "id").limit(n_rows).toArrow()


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_rows(hits, [desc("score"), "item_id"], k, ["query_id"], "rank")
    return ranked.select("query_id", "rank", "item_id", "score")


def _compute_curve_positions(
    points: DataFrame, n_dims: int, max_norm: float, settings: CurveSettings
) -> DataFrame:
    """Compute each point's position on every curve (``places``) as an inclusive item count."""
    sample = _to_matrix(
        _draw(points.filter("NOT is_query"), settings.sample_rows)["vector"], n_dims
    )
    curves = Curves.fit(
        project_to_unit_sphere(sample, max_norm), settings.n_curves, settings.seed
    )

    @arrow_udf("array<long>")
    def compute_curve_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, n_dims)
        norms = np.where(np.asarray(is_query), np.linalg.norm(matrix, axis=1), max_norm)
        flat_keys = curves.keys(project_to_unit_sphere(matrix, norms)).ravel()
        return pa.FixedSizeListArray.from_arrays(flat_keys, settings.n_curves).cast(
            pa.list_(pa.int64())
        )

    curve_keys = posexplode(compute_curve_keys("vector", "is_query")).alias(
        "curve", "key"
    )
    keyed = points.select("id", "is_query", curve_keys)
    is_item = (~col("is_query")).cast("long")
    ranked = running_totals(keyed, ["key", "id", "is_query"], ["curve"], place=is_item)
    sorted_by_curve = sort_array(collect_list(struct("curve", "place")))
    return ranked.groupBy("id", "is_query").agg(sorted_by_curve.place.alias("places"))


def _measure_neighbour_rank_distances(
    points: DataFrame,
    positions: DataFrame,
    k: int,
    n_dims: int,
    settings: CurveSettings,
) -> np.ndarray:
    """Return probe-to-true-neighbour rank distances, minimised over the first 1, 2, ... curves."""
    probes = _draw(points.filter("is_query"), settings.probe_queries)
    probe_ids = probes["id"].to_numpy()
    probe_matrix = _to_matrix(probes["vector"], n_dims)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for items in batches:
            yield _top_hits(
                probe_ids,
                probe_matrix,
                items["id"].to_numpy(),
                _to_matrix(items["vector"], n_dims),
                k,
            )

    pairs = _rank_top_k(
        points.filter("NOT is_query").mapInArrow(brute_force_search, _HITS_SCHEMA), k
    )
    for side, predicate in (("query", "is_query"), ("item", "NOT is_query")):
        side_positions = positions.filter(predicate).selectExpr(
            f"id AS {side}_id", f"places AS {side}_places"
        )
        pairs = side_positions.join(broadcast(pairs), f"{side}_id")
    rank_distances = pairs.select(
        zip_with("query_places", "item_places", lambda a, b: F.abs(a - b))
    )
    per_curve = [row[0] for row in rank_distances.collect()] or [
        [0] * settings.n_curves
    ]
    return np.minimum.accumulate(per_curve, axis=1)


def _tune_search_windows(
    rank_distances: np.ndarray, k: int, points_per_query: float, settings: CurveSettings
) -> tuple[int, int]:
    """Choose the curve count and window radius that meet the target recall at the lowest cost."""
    required_radii = np.quantile(
        rank_distances, settings.target_recall, axis=0, method="higher"
    )
    radii = np.maximum(required_radii, max(settings.least_reach, k + 1)).tolist()
    choices = list(enumerate(radii, start=1))[
        min(settings.least_curves, len(radii)) - 1 :
    ]
    shuffle_cost = _PRODUCTS_PER_COPY * points_per_query
    return min(choices, key=lambda choice: choice[0] * (2 * choice[1] + shuffle_cost))


def _search_windows(
    indexed_points: DataFrame, k: int, n_dims: int, radius: int, segment_rows: int
) -> DataFrame:
    """Split the curves into segments and stream each query against those its window overlaps."""
    margin = when(col("is_query"), radius).otherwise(0)
    position = col("place")
    first_segment = floor(greatest(position - margin, lit(0)) / segment_rows)
    overlapping_segments = sequence(
        first_segment, floor((position + margin) / segment_rows)
    )
    partitioned = (
        indexed_points.select(
            "id", "is_query", "vector", posexplode("places").alias("curve", "place")
        )
        .withColumn("segment", explode(overlapping_segments))
        .repartitionByRange("curve", "segment")
        .sortWithinPartitions("curve", "segment", "is_query", "place")
    )

    def search_segment(
        items: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        item_ids = items["id"].to_numpy()
        item_matrix = _to_matrix(items["vector"], n_dims)
        batch_size = max(_SCORES_PER_BATCH // len(item_ids), 1)
        first_position = items["place"][0].as_py()
        for batch in query_batches:
            for queries in pa.table(batch).to_batches(batch_size):
                centres = queries["place"].to_numpy() - first_position
                starts, stops = np.clip(
                    [centres - radius, centres + radius + 1], 0, len(item_ids)
                )
                span = slice(starts[0], stops[-1])
                item_indices = np.arange(span.start, span.stop)
                outside_window = (item_indices < starts[:, None]) | (
                    item_indices >= stops[:, None]
                )
                query_arrays = queries["id"].to_numpy(), _to_matrix(
                    queries["vector"], n_dims
                )
                yield _top_hits(
                    *query_arrays, item_ids[span], item_matrix[span], k, outside_window
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_segment, items = None, None
        keyed_batches = _split_batches_by_key(batches, ["curve", "segment", "is_query"])
        for (*segment, is_query), group in groupby(
            keyed_batches, key=lambda pair: pair[0]
        ):
            group_batches = (batch for _, batch in group)
            if not is_query:
                loaded_segment = segment
                items = pa.Table.from_batches(group_batches)
            elif segment == loaded_segment:
                yield from search_segment(items, group_batches)

    return partitioned.mapInArrow(search_partition, _HITS_SCHEMA)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_columns: list[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = np.column_stack([np.asarray(batch[name]) for name in key_columns])
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims))
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _top_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    k: int,
    outside_window: np.ndarray | bool = False,
) -> pa.RecordBatch:
    """Return each query's top ``k`` items. Scores are recomputed with a fixed summation order, so
    a pair gets the same score in every batch and identical vectors tie."""
    is_candidate = ~((query_ids[:, None] == item_ids) | outside_window)
    if len(items) > k:
        approx_scores = np.where(is_candidate, queries @ items.T, -np.inf)
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.abs(queries).sum(axis=1)
            * max(items.max(), -items.min())
        )
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    rows, columns = np.nonzero(is_candidate)
    scores = np.zeros(len(rows))
    for query_values, item_values in zip(queries.T, items.T):
        scores += query_values[rows] * item_values[columns]
    order = np.lexsort((item_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    hits = [query_ids[rows[top_k]], item_ids[columns[top_k]], scores[top_k]]
    return pa.record_batch(hits, ["query_id", "item_id", "score"])
