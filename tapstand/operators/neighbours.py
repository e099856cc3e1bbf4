"""An exact k-nearest-neighbour join that avoids a cross join.

1. Among points with identical coordinates, only the k lowest keys can match, so drop the rest.
2. Use a bounded sample to partition space into cells with similar point counts. Dense regions get
   smaller cells, so clusters do not cause task skew.
3. Search each query's home cell (the one containing it) first, with one cell per task. If a cell
   has too many queries or points, salt that side across tasks and replicate the other to each.
4. Forward a query only to the other cells that lie within its k-th neighbour distance.
5. Keep the k nearest candidates for each query.

The sample only affects how work is distributed. The result does not depend on the sampled rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tapstand.functions import column, finite, quoted
from tapstand.operators import kdtree
from tapstand.operators.kdtree import KdTree
from tapstand.operators.ordering import top_rows
from tapstand.session import shuffle_partitions
from tapstand.sources.scratch import checkpoint

# Serialize the tree's code with task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

MAX_TASK_ROWS = 2_000_000
MAX_SAMPLE_ROWS = 1_000_000

# Target cell sizes. Cells exceed them only once the sample has reached its size limit.
_MIN_CELL_ROWS, _MAX_CELL_ROWS = 5_000, 30_000
_MIN_SAMPLE_PER_CELL = 32
_MAX_SAMPLE_PER_CELL = 500

_TASK = ["_cell", "_query_part", "_point_part"]


def nearest_neighbours(
    df: DataFrame,
    points: DataFrame,
    coordinates: Sequence[str],
    k: int,
    key: str = "id",
    max_task_rows: int = MAX_TASK_ROWS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest ``points`` to each row by Euclidean distance; lower keys win ties.

    Returns the row's key, ``neighbour`` (the point's key), the point's other non-coordinate
    columns, ``distance`` and ``place`` (the rank). Keys must be unique in each table. Rows with a
    missing or infinite coordinate are excluded.
    """
    axes = [f"_axis{i}" for i in range(len(coordinates))]
    axis_cols = [finite(name).alias(axis) for name, axis in zip(coordinates, axes)]
    payload_cols = [name for name in points.columns if name not in (key, *coordinates)]
    queries = df.select(column(key), *axis_cols).dropna(subset=axes)
    points = points.select(
        column(key).alias("neighbour"), *quoted(payload_cols), *axis_cols
    )
    points = checkpoint(
        top_rows(points.dropna(subset=axes), ["neighbour"], k, axes).drop("place")
    )

    tree, cell_rows = _build_partition_tree(
        points.select(axes), k, max_task_rows, max_sample_rows
    )
    tree_bc = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(tree))
    points = _assign_home_cells(points, axes, tree_bc)
    task_rows = min(cell_rows, max_task_rows)

    def search(routed: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per cell, and there are far fewer cells than sample rows.
        salt_counts = routed.groupBy("_cell").agg(
            ceil(count("*") / task_rows).alias("_query_part"),
            ceil(lit(cell_rows / task_rows)).alias("_point_part"),
        )
        salted_queries = _salt_and_replicate(
            routed, key, salt_counts, dealt="_query_part", copied="_point_part"
        )
        salted_points = _salt_and_replicate(
            points, "neighbour", salt_counts, dealt="_point_part", copied="_query_part"
        )
        return _search_cells(salted_queries, salted_points, axes, key, k)

    queries = checkpoint(_assign_home_cells(queries, axes, tree_bc))
    order = ["distance", "neighbour"]
    home_matches = checkpoint(top_rows(search(queries), order, k, by=[key]))
    radii = home_matches.filter(col("place") == k).select(column(key), "distance")
    forwarded = checkpoint(
        _route_onwards(queries.join(radii, key, "left"), axes, tree_bc, k)
    )
    return top_rows(
        home_matches.drop("place").unionByName(search(forwarded)), order, k, by=[key]
    )


def majority_vote(neighbours: DataFrame, key: str, target: str) -> DataFrame:
    """Predict each key's most frequent ``nearest_neighbours`` label; the smallest wins ties."""
    votes = neighbours.groupBy(quoted([key, target])).agg(
        count("*").cast("int").alias("n_votes"), F.max("distance").alias("distance")
    )
    top_vote = F.min(struct(-col("n_votes"), column(target).alias("label")))
    return votes.groupBy(column(key)).agg(
        top_vote["label"].alias("predicted"),
        F.max("n_votes").alias("n_votes"),
        F.max("distance").alias("max_distance"),
    )


def _build_partition_tree(
    coords_df: DataFrame, k: int, max_task_rows: int, max_sample_rows: int
) -> tuple[KdTree, int]:
    """Return a tree over a sample, with a leaf per cell, and the expected points per full cell."""
    n_points = max(coords_df.count(), 1)
    rows_per_core = n_points // coords_df.sparkSession.sparkContext.defaultParallelism
    target_rows = min(max(rows_per_core, _MIN_CELL_ROWS), _MAX_CELL_ROWS, max_task_rows)
    fraction = min(1.0, _MAX_SAMPLE_PER_CELL / target_rows, max_sample_rows / n_points)
    table = coords_df.sample(fraction=fraction, seed=0).toArrow()
    sample = (
        np.column_stack(table.columns)
        if table.num_rows
        else np.zeros((1, table.num_columns))
    )
    leaf_size = max(int(target_rows * fraction), _MIN_SAMPLE_PER_CELL, k)
    return KdTree(sample, leaf_size), min(n_points, int(leaf_size / fraction))


def _assign_home_cells(df: DataFrame, axes: list[str], shipped: Broadcast) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = cloudpickle.loads(shipped.value)
        for batch in batches:
            cell_ids = tree.leaf_of(np.column_stack(batch.select(axes).columns))
            yield batch.append_column("_cell", pa.array(cell_ids))

    return df.mapInArrow(
        assign_cells, StructType([*df.schema, StructField("_cell", LongType())])
    )


def _route_onwards(
    queries: DataFrame, axes: list[str], shipped: Broadcast, k: int
) -> DataFrame:
    """Replicate each query to every other cell within its k-th neighbour ``distance``.

    If the home cell has fewer than k points, the sample provides an upper bound on that distance.
    A sample with fewer than k points gives no valid bound, but it also produces only one cell.
    """
    schema = queries.drop("distance").schema
    cols = schema.names

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = cloudpickle.loads(shipped.value)
        for batch in batches:
            coords = np.column_stack(batch.select(axes).columns)
            radius = np.array(batch["distance"])
            is_missing = np.isnan(radius)
            radius[is_missing] = tree.bound(coords[is_missing], k)
            query_idx, cell_ids = tree.regions_within(coords, radius)
            is_other_cell = cell_ids != batch["_cell"].to_numpy()[query_idx]
            copies = batch.select(cols).take(query_idx[is_other_cell])
            yield copies.set_column(
                cols.index("_cell"), "_cell", pa.array(cell_ids[is_other_cell])
            )

    return queries.mapInArrow(route_queries, schema)


def _salt_and_replicate(
    df: DataFrame, key: str, salt_counts: DataFrame, dealt: str, copied: str
) -> DataFrame:
    """Hash each row to one of its cell's ``dealt`` salts and replicate it per ``copied`` salt."""
    return (
        df.join(broadcast(salt_counts), "_cell")
        .withColumn(dealt, pmod(xxhash64(column(key)), col(dealt)))
        .withColumn(copied, explode(expr(f"sequence(0L, {copied} - 1)")))
    )


def _search_cells(
    queries: DataFrame, points: DataFrame, axes: list[str], key: str, k: int
) -> DataFrame:
    point_schema = points.drop(*_TASK, *axes).schema
    point_cols = point_schema.names

    def search(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx = np.empty(0, np.int64)
        point_idx = np.empty(0, np.int64)
        dists = np.empty(0)
        candidates = candidates.sort_by("neighbour")
        if query_table.num_rows and candidates.num_rows:
            tree = KdTree(np.column_stack(candidates.select(axes).columns))
            point_idx, dists = tree.nearest(
                np.column_stack(query_table.select(axes).columns), k
            )
            query_idx = np.repeat(np.arange(query_table.num_rows), point_idx.shape[1])
        matches = candidates.select(point_cols).take(point_idx.ravel())
        matches = matches.add_column(0, key, query_table[key].take(query_idx))
        return matches.append_column("distance", pa.array(dists.ravel()))

    schema = StructType(
        [queries.schema[key], *point_schema, StructField("distance", DoubleType())]
    )
    # The search is far more expensive than the data size suggests, so prevent partition coalescing.
    n_tasks = shuffle_partitions(queries.sparkSession)
    left, right = (
        df.repartition(n_tasks, *_TASK).groupBy(_TASK) for df in (queries, points)
    )
    return left.cogroup(right).applyInArrow(search, schema)
