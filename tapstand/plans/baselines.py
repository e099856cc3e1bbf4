"""Location-only baseline predictions for benchmarking trained models."""

from pyspark.sql import DataFrame, SparkSession

from tapstand.functions import is_located
from tapstand.operators import evaluation
from tapstand.operators.neighbours import majority_vote, nearest_neighbours
from tapstand.plans.inputs import STATUS, WaterPoints
from tapstand.schema import FUNCTIONAL, KEY, COORDINATE_COLUMNS, STATUSES


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for the leave-one-out ward majority baseline."""
    predictions = _predict_ward_majority(spark, data_dir)
    return evaluation.confusion_matrix(predictions, STATUS, "predicted", STATUSES)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 for the leave-one-out ward majority baseline."""
    predictions = _predict_ward_majority(spark, data_dir)
    return evaluation.classification_report(predictions, STATUS, "predicted", STATUSES)


def nearest_neighbour_status(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Predict each test point's status by majority vote of its ``k`` nearest labelled neighbours.

    Distances are measured in degrees. Points without valid coordinates get a null prediction.
    """
    points = WaterPoints(spark, data_dir)
    train_df = (
        points.examples()
        .filter(is_located(COORDINATE_COLUMNS))
        .select(KEY, STATUS, *COORDINATE_COLUMNS)
    )
    test_df = WaterPoints(spark, data_dir, spread=True).test_values.filter(
        is_located(COORDINATE_COLUMNS)
    )
    votes = majority_vote(
        nearest_neighbours(test_df, train_df, COORDINATE_COLUMNS, k, KEY), KEY, STATUS
    )
    return points.test_values.select(KEY).join(votes, KEY, "left")


def _predict_ward_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = WaterPoints(spark, data_dir).examples()
    return evaluation.group_majority_baseline(
        examples, "ward", STATUS, STATUSES, FUNCTIONAL
    )
