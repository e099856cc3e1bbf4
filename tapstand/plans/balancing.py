"""Train/test split and class balancing jobs for the labelled water points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tapstand.operators import sampling
from tapstand.plans.inputs import STATUS, WaterPoints
from tapstand.schema import KEY, MEASURES
from tapstand.sources.outputs import Output
from tapstand.sources.scratch import checkpoint, staged


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic stratified split, holding out 20% of each class, rounded down."""
    return sampling.train_test_split(
        _load_statuses(spark, data_dir), KEY, stratify=STATUS
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled water point so that all classes have the same total weight."""
    return sampling.class_weights(_load_statuses(spark, data_dir), STATUS)


def oversample_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample minority classes, publish the ``balanced`` table and return row counts per id."""
    output = Output.of_job(spark, "oversample_minority", output_dir)
    with staged(
        WaterPoints(spark, data_dir).examples()
    ) as examples, output.publish() as version:
        balanced = version.write("balanced", sampling.oversample(examples, KEY, STATUS))
    return balanced.groupBy(KEY, STATUS).agg(count("*").alias("n_copies"))


def synthetic_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize minority-class samples by interpolating measures between same-class neighbours."""
    examples = WaterPoints(spark, data_dir).examples()
    return sampling.synthetic_oversample(examples, KEY, STATUS, MEASURES)


def _load_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(WaterPoints(spark, data_dir).examples().select(KEY, STATUS))
