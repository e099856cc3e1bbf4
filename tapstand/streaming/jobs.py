"""Streaming jobs for water point data.

Each job processes the files added since its last run on the same ``output_dir`` and returns its
persisted result. No job uses a watermark, so late rows are never dropped. Results are unaffected
by duplicates, batch boundaries and arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapstand.functions import flag, lowercase, utc_day
from tapstand.models.encoder import MIN_CATEGORY_ROWS
from tapstand.operators.cleaning import fill_categorical
from tapstand.operators.encoding import Vocabulary, encode_features
from tapstand.operators.quality import count_missing_per_row
from tapstand.operators.segments import MIN_SUPPORT, class_counts, class_percentages
from tapstand.operators.selection import nan_to_null
from tapstand.plans.features import fit_vocabulary
from tapstand.plans.inputs import STATUS, WaterPoints, recorded_on
from tapstand.plans.prediction import load_status_model, score_forms, train_status_model
from tapstand.plans.revisits import VISIT_ORDER
from tapstand.schema import CLASSES, DATASET_SCHEMAS, FEATURES, KEY, LABEL
from tapstand.sources.deliveries import load_deliveries
from tapstand.sources.outputs import StagedVersion, Output
from tapstand.streaming.runner import append_batches, publish_batches, read_stream
from tapstand.streaming.state import (
    update_running_totals,
    publish_deduplicated,
    publish_latest,
)


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load or quarantine incoming CSV lines, and return cumulative outcome counts per file."""
    output = Output.of_job(spark, "stream_ingest_csv", output_dir)

    def write_batch(lines: DataFrame, staged_version: StagedVersion) -> None:
        counts_by_file = load_deliveries(lines, DATASET_SCHEMAS, staged_version)
        update_running_totals(
            counts_by_file, ["file_name"], "ledger_to_date", output, staged_version
        )

    publish_batches(
        read_stream(spark, data_dir, "csv_lines", spread=True), output, write_batch
    )
    return output.read("ledger_to_date")


def stream_join_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the form and label streams, appending each matched water point to ``labelled`` once.

    From the next batch on, the state store retains only the id of a matched point.
    """
    output = Output.of_job(spark, "stream_join_labels", output_dir)
    forms = nan_to_null(read_stream(spark, data_dir, "train_values"))
    labels = read_stream(spark, data_dir, "train_labels")
    publish_deduplicated([forms, labels], KEY, output, "labelled")
    return output.read_appended("labelled")


def stream_status_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain status percentages by ``management``, using each water point's latest visit."""
    output = Output.of_job(spark, "stream_status_scorecard", output_dir)
    visits = fill_categorical(
        read_stream(spark, data_dir, "resurveys"), ["management"]
    ).select(KEY, *VISIT_ORDER, "management", lowercase(LABEL).alias(STATUS))

    def write_batch(changes: DataFrame, staged_version: StagedVersion) -> None:
        counts = class_counts(changes, ["management"], STATUS, CLASSES)
        totals = update_running_totals(
            counts, ["management"], "counts", output, staged_version
        )
        scorecard = totals.filter("n_labelled > 0").select(
            "management",
            col("n_labelled").alias("n_points"),
            *class_percentages(CLASSES, "n_labelled"),
            (col("n_labelled") >= MIN_SUPPORT).alias("is_supported"),
        )
        staged_version.write("scorecard", scorecard)

    publish_latest(visits, KEY, VISIT_ORDER, output, write_batch)
    return output.read("scorecard")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of visits, missing values, placeholder zeros and bad dates by UTC save date."""
    output = Output.of_job(spark, "stream_quality_monitor", output_dir)
    visits = read_stream(spark, data_dir, "resurveys").filter("saved_at IS NOT NULL")
    metrics = {
        "n_visits": lit(1),
        "n_missing_cells": count_missing_per_row(visits, FEATURES),
        "n_zero_year": flag("construction_year", 0),
        "n_zero_population": flag("population", 0),
        "n_zero_height": flag("gps_height", 0),
        "n_zero_longitude": flag("longitude", 0),
        "n_bad_dates": (col("date_recorded").isNotNull() & recorded_on().isNull()).cast(
            "int"
        ),
    }
    visit_metrics = visits.withColumns({"saved_on": utc_day("saved_at"), **metrics})
    visit_metrics = visit_metrics.select("visit_id", "saved_on", *metrics)

    def write_batch(batch_df: DataFrame, staged_version: StagedVersion) -> None:
        counts = batch_df.groupBy("saved_on").agg(
            *[F.sum(name).alias(name) for name in metrics]
        )
        update_running_totals(
            counts, ["saved_on"], "daily_quality", output, staged_version
        )

    publish_deduplicated(
        [visit_metrics], "visit_id", output, "checked_visits", write_batch
    )
    return output.read("daily_quality")


def stream_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode incoming test forms as numeric features and append them to ``encoded``.

    The vocabulary is fitted on the first run and then reused, so category codes stay stable.
    """
    output = Output.of_job(spark, "stream_encode", output_dir)
    training_output = output.part("training")
    if training_output.current() is None:
        with training_output.publish() as staged_version:
            staged_version.write(
                "vocabulary", fit_vocabulary(WaterPoints(spark, data_dir))
            )
    vocabulary = Vocabulary(training_output.read("vocabulary"))
    encode = partial(encode_features, vocabulary=vocabulary, keep=[KEY])
    forms = read_stream(spark, data_dir, "test_values", spread=True)
    return append_batches(forms, output, "encoded", encode)


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "logistic",
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Append a predicted status for each incoming test form to ``predictions``.

    The model is trained on all examples in the first run and then reused for consistent scoring.
    """
    output = Output.of_job(spark, "stream_predict", output_dir)
    training_output = output.part("training")
    if training_output.current() is None:
        with training_output.publish() as staged_version:
            train_status_model(data_dir, family, min_category_rows, staged_version)
    classifier = load_status_model(training_output.current())
    forms = read_stream(spark, data_dir, "test_values", spread=True)
    return append_batches(
        forms, output, "predictions", partial(score_forms, classifier)
    )
