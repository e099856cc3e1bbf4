"""Jobs that train status classifiers and evaluate them on held-out water points.

The ``fit_*`` jobs use a deterministic 80/20 train/holdout split, publish the model and a prediction
for every example, and report the holdout's confusion matrix, precision, recall and F1.

In every job, categories with fewer than ``min_category_rows`` training rows are treated as unseen.
There is no limit to the number of categories.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit

from tapstand.models import classifiers, inspection, validation
from tapstand.models.classifiers import (
    MODEL_FAMILIES,
    Classifier,
    fit_classifier,
    fit_encoded,
)
from tapstand.models.encoder import MIN_CATEGORY_ROWS, ShareEncoder, ClassificationTask
from tapstand.operators.evaluation import (
    classification_report,
    confusion_matrix,
    overall_scores,
)
from tapstand.operators.ordering import number_rows
from tapstand.operators.sampling import HOLDOUT, TRAIN, train_test_split
from tapstand.plans.inputs import STATUS, WaterPoints, pump_age
from tapstand.schema import CLASSES, FEATURES, KEY, STATUSES
from tapstand.session import run_concurrently
from tapstand.sources.outputs import StagedVersion, Output
from tapstand.sources.scratch import cached, staged_in_pieces
from tapstand.sources.tables import create_small_df

MODEL = "model"

# Maps each class label to its predicted probability column.
PROBABILITIES = {label: f"p_{name}" for name, label in CLASSES.items()}

_IDENTITY = [KEY, STATUS, "subset"]

# An example takes about 60 bytes in Parquet, but ten times that as a vector and more in boosting.
_TASK_EXAMPLES = 200_000


def fit_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Train the baseline, a three-class logistic regression."""
    output = Output.of_job(spark, "fit_logistic", output_dir)
    return _run_training_job(
        data_dir, output, build_status_task(min_category_rows), classifiers.logistic()
    )


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Train a random forest."""
    output = Output.of_job(spark, "fit_forest", output_dir)
    return _run_training_job(
        data_dir, output, build_status_task(min_category_rows), classifiers.forest()
    )


def fit_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Train gradient-boosted trees for the three classes."""
    output = Output.of_job(spark, "fit_boosted", output_dir)
    return _run_training_job(
        data_dir, output, build_status_task(min_category_rows), classifiers.boosted()
    )


def fit_rebalanced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Train with balanced class weights, trading accuracy for recall on pumps that need repair."""
    output = Output.of_job(spark, "fit_rebalanced", output_dir)
    task = build_status_task(min_category_rows)
    return _run_training_job(
        data_dir, output, task, classifiers.logistic(), balanced=True
    )


def fit_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Train a decision tree, publish its ``splits`` and return predictions with ``leaf_no``."""
    output = Output.of_job(spark, "fit_tree", output_dir)
    task = build_status_task(min_category_rows)
    estimator = classifiers.tree(leafCol="leaf_no")
    with stage_status_examples(
        WaterPoints(spark, data_dir)
    ) as examples, output.publish() as draft:
        tree, predictions = fit_and_evaluate(examples, task, estimator, draft)
        draft.write("splits", inspection.tree_splits(spark, tree))
    # No tree is fitted for single-class training data, so every example is assigned to leaf 0.
    leaf = col("leaf_no") if tree.models else lit(0)
    return predictions.withColumn("leaf_no", leaf.cast("long"))


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 20,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Return the training loss per boosting iteration, along with the class-prior baseline loss.

    Also publishes the curve as the tab-separated ``loss_log``.
    """
    with stage_status_examples(WaterPoints(spark, data_dir)) as examples:
        encoder = ShareEncoder.fit(examples, build_status_task(min_category_rows))
        with cached(encoder.transform(examples, [STATUS])) as encoded:
            estimator = classifiers.boosted(maxIter=iterations, maxDepth=3)
            model = fit_encoded(encoded, STATUS, encoder, estimator)
            if model.models:
                losses = sorted(inspection.loss_curve(model, encoded, STATUS).collect())
            else:
                losses = [(iteration, 0.0) for iteration in range(iterations)]
    with Output.of_job(spark, "boosting_loss_curve", output_dir).publish() as draft:
        curve = create_small_df(spark, losses, "iteration int, train_loss double")
        loss_log = draft.write("loss_log", curve, "tsv")
    baseline_loss = math.fsum(
        prior * math.log(1 / prior) for prior in encoder.class_shares if prior
    )
    n_examples = lit(sum(encoder.class_sizes)).cast("long")
    return loss_log.withColumns(
        {"baseline_loss": lit(baseline_loss), "n_examples": n_examples}
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    family: str = "forest",
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Rank the input features by importance, using a random forest by default."""
    task = ClassificationTask(FEATURES, STATUS, STATUSES, min_category_rows)
    with stage_status_examples(WaterPoints(spark, data_dir)) as examples:
        model = fit_classifier(examples, task, MODEL_FAMILIES[family]())
        return inspection.feature_importance(model, examples)


def logistic_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Rank the input features by their contribution to each class score in the logistic baseline.

    The model is fitted on all examples, and its ``coefficients`` are published.
    """
    output = Output.of_job(spark, "logistic_importance", output_dir)
    with stage_status_examples(
        WaterPoints(spark, data_dir)
    ) as examples, output.publish() as draft:
        encoder = ShareEncoder.fit(
            examples, ClassificationTask(FEATURES, STATUS, STATUSES, min_category_rows)
        )
        with cached(encoder.transform(examples, [STATUS])) as encoded:
            model = fit_encoded(encoded, STATUS, encoder, classifiers.logistic())
            coefficients = inspection.coefficients(spark, model)
            draft.write("coefficients", coefficients.withColumnRenamed("label", STATUS))
            contributions = inspection.score_contributions(model, encoded)
    return contributions.withColumnRenamed("label", STATUS)


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Cross-validate the logistic baseline and return its accuracy and macro F1 per fold."""
    task = build_status_task(min_category_rows)
    candidates = {"logistic": classifiers.logistic()}
    with stage_status_examples(WaterPoints(spark, data_dir)) as examples:
        scores = validation.cross_validate(examples, task, candidates, KEY, folds)
    return scores.select(
        "fold_no",
        expr("sum(n) OVER (PARTITION BY model)").alias("n_examples"),
        col("n").alias("n_test"),
        "accuracy",
        "macro_f1",
        "majority_share",
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (3, 6, 9),
    leaf_sizes: Sequence[int] = (1, 50),
    folds: int = 3,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Cross-validate a tree's depth and leaf size, and publish the best refitted on all examples.

    The best has the highest mean macro F1, and among equals is the simplest.
    """
    grid = {f"depth {d}, leaf {n}": (d, n) for d, n in product(depths, leaf_sizes)}
    trees = {
        k: classifiers.tree(maxDepth=d, minInstancesPerNode=n)
        for k, (d, n) in grid.items()
    }
    output = Output.of_job(spark, "grid_search", output_dir)
    task = build_status_task(min_category_rows)
    with stage_status_examples(
        WaterPoints(spark, data_dir)
    ) as examples, output.publish() as draft:
        mean_scores = (
            validation.cross_validate(examples, task, trees, KEY, folds)
            .groupBy("model")
            .agg(F.sum("n"), avg("accuracy"), avg("macro_f1").alias("f1"))
            .collect()
        )
        best_name = min(
            mean_scores,
            key=lambda row: (-row.f1, grid[row.model][0], -grid[row.model][1]),
        ).model
        draft.report(best=best_name)
        fit_classifier(examples, task, trees[best_name]).save(spark, draft.path(MODEL))
        scores = create_small_df(
            spark,
            [
                (*grid[name], *metrics, name == best_name)
                for name, *metrics in mean_scores
            ],
            "max_depth int, min_leaf int, n_examples long, "
            "mean_accuracy double, mean_macro_f1 double, is_best boolean",
        )
        return draft.write("scores", scores)


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Rank every model family and a majority-class baseline by macro F1 on the same holdout."""
    candidates = {name: factory() for name, factory in MODEL_FAMILIES.items()} | {
        "majority": None
    }
    output = Output.of_job(spark, "compare_models", output_dir)
    task = build_status_task(min_category_rows)
    with stage_status_examples(
        WaterPoints(spark, data_dir)
    ) as examples, output.publish() as draft:
        return draft.write(
            "ranking", rank_candidates(examples, task, candidates, draft)
        )


def build_status_task(min_category_rows: int = MIN_CATEGORY_ROWS) -> ClassificationTask:
    """Build the classification task that predicts status from the input features and pump age."""
    return ClassificationTask(
        [*FEATURES, "pump_age"], STATUS, STATUSES, min_category_rows
    )


def stage_status_examples(points: WaterPoints) -> AbstractContextManager[DataFrame]:
    """Stage labelled water points with the ``build_status_task`` features for a ``with`` block."""
    return stage_examples(points.examples(), points.n_rows)


def stage_examples(
    labelled: DataFrame, source_row_count: int = 0
) -> AbstractContextManager[DataFrame]:
    """Stage any labelled forms in the same way as ``stage_status_examples``.

    Larger inputs increase the number of Spark tasks rather than the rows per task.
    """
    return staged_in_pieces(
        with_derived_features(labelled), _TASK_EXAMPLES, source_row_count
    )


def with_derived_features(forms: DataFrame) -> DataFrame:
    """Add the derived features required by ``build_status_task``."""
    return forms.withColumn("pump_age", pump_age())


def probability_columns() -> list[Column]:
    """Expand a classifier's ``probabilities`` into one ``p_<class>`` column per class."""
    return [
        col("probabilities")[i].alias(name)
        for i, name in enumerate(PROBABILITIES.values())
    ]


def fit_and_evaluate(
    examples: DataFrame,
    task: ClassificationTask,
    estimator: Estimator,
    draft: StagedVersion,
    balanced: bool = False,
) -> tuple[Classifier, DataFrame]:
    """Fit on an 80% split, save the model and all ``predictions``, and report holdout metrics."""
    split = train_test_split(examples, KEY)
    is_train = col("subset") == TRAIN
    encoder = ShareEncoder.fit(split.filter(is_train), task)
    with cached(encoder.transform(split, _IDENTITY)) as encoded:
        classifier = fit_encoded(
            encoded.filter(is_train), STATUS, encoder, estimator, balanced
        )
        writers = {
            "predictions": partial(
                _write_predictions, classifier.predict_encoded(encoded), draft
            ),
            "model": partial(classifier.save, draft.spark, draft.path(MODEL)),
        }
        return classifier, run_concurrently(draft.spark, writers)["predictions"]


def rank_candidates(
    examples: DataFrame,
    task: ClassificationTask,
    candidates: validation.Candidates,
    draft: StagedVersion,
) -> DataFrame:
    """Evaluate candidates on the same holdout, report their metrics and rank them by macro F1."""
    split = train_test_split(examples, KEY)
    predictions = validation.holdout_outcomes(
        split, task, candidates, col("subset") == HOLDOUT
    )
    report_scores(predictions, draft, by=["model"])
    scores = overall_scores(
        predictions, "actual", "predicted", STATUSES, by=["model"]
    ).select(
        "model",
        lit(examples.count()).cast("long").alias("n_examples"),
        col("n").alias("n_holdout"),
        "accuracy",
        "macro_precision",
        "macro_recall",
        "macro_f1",
    )
    return number_rows(scores, [desc("macro_f1"), "model"])


def report_scores(
    predictions: DataFrame, draft: StagedVersion, by: Sequence[str] = ()
) -> None:
    """Report the confusion matrix and per-class metrics for ``actual`` vs. ``predicted`` status."""
    tables = {
        "confusion_matrix": confusion_matrix(
            predictions, "actual", "predicted", STATUSES, by
        ),
        "scores": classification_report(
            predictions, "actual", "predicted", STATUSES, by
        ),
    }
    results = run_concurrently(
        draft.spark, {name: table.collect for name, table in tables.items()}
    )
    draft.report(
        **{name: [row.asDict() for row in rows] for name, rows in results.items()}
    )


def _write_predictions(scored: DataFrame, draft: StagedVersion) -> DataFrame:
    extra_cols = scored.drop(*_IDENTITY, "probabilities", "predicted").columns
    columns = [*_IDENTITY, *probability_columns(), "predicted", *extra_cols]
    predictions = draft.write("predictions", scored.select(columns))
    holdout = predictions.filter(col("subset") == HOLDOUT)
    report_scores(holdout.withColumnRenamed(STATUS, "actual"), draft)
    return predictions


def _run_training_job(
    data_dir: str,
    output: Output,
    task: ClassificationTask,
    estimator: Estimator,
    balanced: bool = False,
) -> DataFrame:
    points = WaterPoints(output.spark, data_dir)
    with stage_status_examples(points) as examples, output.publish() as draft:
        _, predictions = fit_and_evaluate(examples, task, estimator, draft, balanced)
    return predictions
