"""Evaluate predicted probabilities with one-vs-rest metrics.

A rare class seldom has the highest probability, so its recall says little about how well the model
separates it. ``probabilities`` maps each label to the column that holds its predicted probability.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from tapstand.functions import column
from tapstand.operators.distributions import EqualBins
from tapstand.operators.ordering import running_totals
from tapstand.operators.weights import weighted_count, weighted_mean, select_weighted


def ranking_scores(
    df: DataFrame, target: str, probabilities: Mapping[str, str]
) -> DataFrame:
    """Compute ranking metrics and the optimal decision threshold for each class.

    Returns the exact ``roc_auc`` and ``average_precision``, and the inclusive ``threshold`` that
    maximizes ``f1``, with its ``precision`` and ``recall``. Ties go to the highest threshold. A
    metric is null if it is undefined because there are no positive or no negative rows.
    """
    scores = _explode_one_vs_rest(df, target, probabilities)
    per_threshold = scores.groupBy("label", col("probability").alias("threshold")).agg(
        weighted_count(scores, col("is_hit")).alias("hits"),
        weighted_count(scores, ~col("is_hit")).alias("misses"),
    )
    positives, negatives, true_pos, support = map(
        col, ["hits", "misses", "found", "support"]
    )
    curve = running_totals(
        per_threshold,
        [desc("threshold")],
        ["label"],
        found=positives,
        called=positives + negatives,
    )
    class_support = curve.groupBy("label").agg(F.sum(positives).alias("support"))

    precision = true_pos / col("called")
    threshold_metrics = struct(
        (2 * true_pos / (col("called") + support)).alias("f1"),
        "threshold",
        precision.alias("precision"),
        try_divide(true_pos, support).alias("recall"),
    )
    # Each negative forms a concordant pair with every higher-scored positive; ties count as half.
    concordant = F.sum(negatives * (true_pos - positives / 2))
    return (
        curve.join(broadcast(class_support), "label")
        .groupBy("label", support)
        .agg(
            try_divide(concordant, support.cast("double") * F.sum(negatives)).alias(
                "roc_auc"
            ),
            try_divide(F.sum(positives * precision), support).alias(
                "average_precision"
            ),
            F.max(threshold_metrics).alias("best"),
        )
        .select("*", "best.*")
        .drop("best")
    )


def calibration_table(
    df: DataFrame, target: str, probabilities: Mapping[str, str], bins: int = 10
) -> DataFrame:
    """Return the mean predicted probability and observed rate per class and non-empty bin."""
    scores = _explode_one_vs_rest(df, target, probabilities)
    bin_no = EqualBins(lit(0.0), lit(1.0), bins).number(col("probability"))
    return scores.groupBy("label", bin_no.alias("bin_no")).agg(
        weighted_count(scores).alias("n"),
        weighted_mean(scores, col("probability")).alias("mean_probability"),
        weighted_mean(scores, col("is_hit")).alias("observed_share"),
    )


def _explode_one_vs_rest(
    df: DataFrame, target: str, probabilities: Mapping[str, str]
) -> DataFrame:
    class_structs = [
        struct(
            lit(label).alias("label"),
            column(name).alias("probability"),
            (column(target) == label).alias("is_hit"),
        )
        for label, name in probabilities.items()
    ]
    return select_weighted(df, inline(array(*class_structs))).dropna()
