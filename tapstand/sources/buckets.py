"""Read and write tables bucketed by key, so joins and deduplication avoid a shuffle.

Spark tracks bucketing only in its catalog. A sidecar file records the bucket spec so that any later
session can register the table again, with or without a metastore. Other readers see the directory
as plain Parquet.
"""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tapstand.functions import column, quote
from tapstand.sources.files import Location

_LAYOUT_FILE = "_buckets.json"


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write a new table with one sorted file per bucket, failing if the path exists.

    Each bucket is written and joined by a single task, so the key must not be heavily skewed.
    Tables to be joined need the same key and the same number of buckets.
    """
    spark = df.sparkSession
    location = Location(spark, path)
    if location.exists():
        raise FileExistsError(path)
    table_name = f"tapstand_{uuid.uuid4().hex}"
    writer = (
        df.repartition(n_buckets, column(key))
        .write.bucketBy(n_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(table_name, format="parquet", path=location.full_path())
    # The table is external, so dropping it removes the catalog entry but keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    layout = {
        "key": key,
        "n_buckets": n_buckets,
        "columns": df.schema.toNullable().toDDL(),
    }
    Location(spark, f"{path}/{_LAYOUT_FILE}").create(json.dumps(layout))


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` was written by ``write_bucketed``."""
    if Location(spark, path).is_file():
        return False
    return Location(spark, f"{path}/{_LAYOUT_FILE}").exists()


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table, registering it in the current database if needed."""
    full_path = Location(spark, path).full_path()
    layout = json.loads(Location(spark, f"{path}/{_LAYOUT_FILE}").read_text())
    table_name = (
        "tapstand_" + hashlib.sha256(f"{full_path} {layout}".encode()).hexdigest()[:32]
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({layout['columns']}) USING parquet "
        f"CLUSTERED BY ({quote(layout['key'])}) INTO {layout['n_buckets']:d} BUCKETS "
        "LOCATION :path",
        args={"path": full_path},
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
