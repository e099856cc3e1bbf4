"""Feature engineering jobs. All transformations are fitted on training data only."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from tapstand.operators import encoding
from tapstand.operators.cleaning import (
    NULL_TOKEN,
    fill_categorical,
    sentinel_to_null,
    stringify,
)
from tapstand.operators.encoding import Vocabulary, encode_features
from tapstand.operators.imputation import fill_with_medians, fit_medians
from tapstand.operators.joins import union_tagged
from tapstand.operators.lookup import ROW_KEY
from tapstand.operators.profiling import compare_frequencies, materialize_frequencies
from tapstand.operators.quality import require_complete
from tapstand.operators.reshape import fill_null_frequencies
from tapstand.operators.selection import split_features
from tapstand.operators.target_encoding import TargetEncoder
from tapstand.operators.weights import WEIGHT
from tapstand.plans.inputs import STATUS, WaterPoints, normalize_labels
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    CLASSES,
    FEATURES,
    KEY,
    LABEL,
    MEASURES,
    GEO_LEVELS,
)
from tapstand.session import run_concurrently
from tapstand.sources.outputs import Output
from tapstand.sources.scratch import checkpoint, scratch_table, staged_in_pieces

MANY_VALUED = ["funder", "installer", "wpt_name", "subvillage", "ward", "scheme_name"]
IMPUTED = ["construction_year", "population", "gps_height"]

# Number of rows a task can aggregate and sort in memory without spilling to disk.
_TASK_FORMS = 400_000


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish fully numeric ``train_features`` and ``test_features``, with ``train_labels``.

    Also publishes the labelled training features as ``train_labelled``, the ``vocabulary`` for
    reuse, and a ``profile`` of the features before and after encoding. Returns the union of the
    labelled training rows and the test rows. Features and labels are joined once, and the label
    column is carried through subsequent steps.
    """
    points = WaterPoints(spark, data_dir, spread=True)
    output = Output.of_job(spark, "prepare_features", output_dir)
    keyed = points.merged_compactly().withColumn(ROW_KEY, monotonically_increasing_id())
    with staged_in_pieces(
        keyed, _TASK_FORMS, points.n_rows
    ) as merged, output.publish() as staging:
        numeric_freqs, string_freqs = materialize_frequencies(
            merged.drop(KEY, LABEL, ROW_KEY)
        )
        codes = staging.write("vocabulary", _fit_category_codes(string_freqs))

        def write_training(vocabulary: Vocabulary) -> DataFrame:
            encoded = encode_features(
                merged, vocabulary, keep=[KEY, LABEL, ROW_KEY]
            ).drop(ROW_KEY)
            labelled = staging.write("train_labelled", encoded)
            features, labels = split_features(labelled, LABEL, KEY)
            staging.write_all({"train_features": features, "train_labels": labels})
            require_complete(features)
            return labelled

        def write_test(vocabulary: Vocabulary) -> DataFrame:
            encoded = encode_features(points.test_values, vocabulary, keep=[KEY])
            features = staging.write("test_features", encoded)
            require_complete(features)
            return features

        def write_features() -> dict[str, DataFrame]:
            vocabulary = Vocabulary(codes)
            writers = {"train": write_training, "test": write_test}
            return run_concurrently(
                spark, {k: partial(w, vocabulary) for k, w in writers.items()}
            )

        tasks = {
            "features": write_features,
            "profile": lambda: staging.write(
                "profile", _compare_profiles(numeric_freqs, string_freqs, codes)
            ),
        }
        return union_tagged(run_concurrently(spark, tasks)["features"], "dataset")


def profile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's profile before and after ``prepare_features`` fills and encodes it."""
    numeric_freqs, string_freqs = materialize_frequencies(
        WaterPoints(spark, data_dir).counted().drop(KEY, LABEL)
    )
    return _compare_profiles(
        numeric_freqs, string_freqs, _fit_category_codes(string_freqs)
    )


def fit_ordinal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish the ``vocabulary``, which maps each feature's categories to integer codes."""
    vocabulary = fit_vocabulary(WaterPoints(spark, data_dir))
    with Output.of_job(spark, "fit_ordinal", output_dir).publish() as staging:
        return staging.write("vocabulary", vocabulary).drop("n_rows")


def fit_vocabulary(points: WaterPoints) -> DataFrame:
    """Fit ordinal codes on all records with a matching label row, treating null as a category."""
    stringified = stringify(points.counted(), CATEGORICAL_FEATURES)
    return encoding.fit_ordinal(stringified, CATEGORICAL_FEATURES)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's integer code and the lowercase status decoded from it."""
    labels = normalize_labels(WaterPoints(spark, data_dir).labels)
    vocabulary = Vocabulary(encoding.fit_ordinal(labels, [STATUS]))
    encoded = vocabulary.encode(labels, [STATUS], unknown=None)
    decoded = vocabulary.decode(
        encoded.withColumn("label_code", col(STATUS).cast("int")), [STATUS]
    )
    return decoded.select(KEY, "label_code", col(STATUS).alias("decoded"))


def collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each high-cardinality column to its 10 most frequent training values and ``other``."""
    points = WaterPoints(spark, data_dir)
    top_values = encoding.common_values(points.values, MANY_VALUED)
    return encoding.collapse_rare(_union_train_test(points, MANY_VALUED), top_values)


def target_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = 10.0,
    folds: int = 5,
) -> DataFrame:
    """Target-encode the high-cardinality columns as smoothed class proportions.

    Training rows are assigned to folds by id modulo ``folds`` and encoded out-of-fold to prevent
    target leakage. Test rows use encodings fitted on all training examples, which are published as
    ``shares`` for encoding new records. Nulls are treated as the category ``missing``.
    """
    points = WaterPoints(spark, data_dir)
    fill_missing = partial(fill_categorical, cols=MANY_VALUED, token="missing")
    train_df = scratch_table(
        fill_missing(points.examples().select(KEY, STATUS, *MANY_VALUED))
    )
    fold = pmod(KEY, lit(folds))
    encoder = TargetEncoder(
        train_df, MANY_VALUED, STATUS, CLASSES, fold, folds, smoothing
    )
    with Output.of_job(spark, "target_encode", output_dir).publish() as staging:
        staging.write("shares", encoder.shares())
    test_df = fill_missing(points.test_values.select(KEY, *MANY_VALUED))
    combined = union_tagged({"train": train_df, "test": test_df}, "dataset")
    return encoder.transform(combined, when(col("dataset") == "train", fold))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert training and test measures to z-scores using training set statistics."""
    points = WaterPoints(spark, data_dir)
    scales = encoding.fit_scales(points.values, MEASURES)
    return encoding.standardize(_union_train_test(points, MEASURES), scales)


def impute_by_place(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing construction year, population and GPS height with training medians by area.

    Uses the ward median, falling back to the district, region and then national median.
    Returns all training and test records, and publishes the ``medians`` for reuse.
    """
    points = WaterPoints(spark, data_dir)
    train_df = sentinel_to_null(points.distinct_forms(), IMPUTED)
    with Output.of_job(spark, "impute_by_place", output_dir).publish() as staging:
        medians = staging.write("medians", fit_medians(train_df, IMPUTED, GEO_LEVELS))
    combined = sentinel_to_null(
        _union_train_test(points, [*IMPUTED, *GEO_LEVELS]), IMPUTED
    )
    return fill_with_medians(combined, medians, IMPUTED, GEO_LEVELS).drop(*GEO_LEVELS)


def _union_train_test(points: WaterPoints, cols: list[str]) -> DataFrame:
    combined = union_tagged(
        {"train": points.values, "test": points.test_values}, "dataset"
    )
    return combined.select("dataset", KEY, *cols)


def _fit_category_codes(texts: DataFrame) -> DataFrame:
    return encoding.assign_codes(fill_null_frequencies(texts, NULL_TOKEN))


def _compare_profiles(
    numbers: DataFrame, texts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compare feature profiles before and after null filling and encoding.

    Both steps are value-to-value mappings, so the profiles can be derived from frequency tables.
    Filling affects at most two frequency rows per column: null and zero. Those are checkpointed
    once, and a single scan of the remaining numeric frequencies serves both stages.
    """
    null_or_zero = checkpoint(
        numbers.filter("value IS NULL OR value = 0").repartition(1)
    )
    filled = fill_null_frequencies(null_or_zero, 0.0)
    codes = vocabulary.selectExpr(
        "column_name", "double(code) AS value", f"n_rows AS {WEIGHT}"
    )
    stage_freqs = union_tagged(
        {"before": null_or_zero, "after": filled.unionByName(codes)}, "stage"
    )
    both_stages = explode(lit(["before", "after"]))
    return compare_frequencies(
        numbers=numbers.filter("value != 0")
        .withColumn("stage", both_stages)
        .unionByName(stage_freqs),
        texts=union_tagged({"before": texts}, "stage"),
        before=FEATURES,
        after=FEATURES,
    )
