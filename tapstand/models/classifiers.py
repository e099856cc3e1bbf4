"""Estimator factories, and a wrapper that pairs fitted models with their feature encoder."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, element_at, expr, get, lit

from tapstand.functions import column, literal_array
from tapstand.models.encoder import ShareEncoder, ClassificationTask
from tapstand.session import run_concurrently
from tapstand.sources.files import Location
from tapstand.sources.scratch import cached, get_checkpoint_dir

SAMPLE_WEIGHT = "_sample_weight"

_SEED = 7

# Training runs many short passes, so scheduling overhead dominates tasks with fewer rows than this.
# A random forest processes each row once per tree.
_MIN_TASK_ROWS = 20_000


def logistic(**params) -> LogisticRegression:
    """Create a multinomial logistic regression with a light L2 penalty; ``params`` go to MLlib."""
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return estimator.setParams(**params)


def tree(**params) -> DecisionTreeClassifier:
    """Create a decision tree estimator."""
    estimator = DecisionTreeClassifier(maxDepth=7, minInstancesPerNode=20, seed=_SEED)
    return estimator.setParams(**params)


def forest(**params) -> RandomForestClassifier:
    """Create a random forest estimator."""
    estimator = RandomForestClassifier(
        numTrees=20,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.25",
        seed=_SEED,
    )
    return estimator.setParams(**params)


def boosted(**params) -> GBTClassifier:
    """Create a GBT estimator. MLlib's is binary only, so multiclass tasks use a chain of models."""
    estimator = GBTClassifier(
        maxIter=10, maxDepth=4, stepSize=0.5, minInstancesPerNode=10, seed=_SEED
    )
    return estimator.setParams(**params)


MODEL_FAMILIES = {
    "logistic": logistic,
    "tree": tree,
    "forest": forest,
    "boosted": boosted,
}


@dataclass
class Classifier:
    """A feature encoder and the MLlib models fitted on its output.

    ``models`` holds one multiclass model, or a binary model for each class in ``get_class_order``
    except the last. If it is empty, every row gets the class priors (the majority-class baseline).
    """

    encoder: ShareEncoder
    models: Sequence[Model] = ()

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, ``probabilities`` in label order, and ``predicted``."""
        return self.predict_encoded(self.encoder.transform(df, keep))

    def predict_encoded(self, encoded: DataFrame) -> DataFrame:
        """Like ``predict``, for rows already transformed by this classifier's encoder."""
        scored = PipelineModel(list(self.models)).transform(encoded)
        probability_cols = [model.getProbabilityCol() for model in self.models]
        argmax = expr("int(array_position(probabilities, array_max(probabilities)))")
        return (
            scored.withColumn("probabilities", self._combine(probability_cols))
            .withColumn(
                "predicted", element_at(literal_array(self.encoder.labels), argmax)
            )
            .drop("features", *probability_cols)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder and the models to a new directory."""
        writes = {"encoder": partial(self.encoder.save, path)}
        if self.models:
            writes["models"] = partial(
                PipelineModel(list(self.models)).save, f"{path}/mllib"
            )
        run_concurrently(spark, writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        encoder = ShareEncoder.load(spark, path)
        if not Location(spark, f"{path}/mllib").exists():
            return cls(encoder)
        return cls(encoder, PipelineModel.load(f"{path}/mllib").stages)

    def _combine(self, probability_cols: list[str]) -> Column:
        if not probability_cols:
            return literal_array(self.encoder.class_shares, "double")
        if not isinstance(self.models[0], GBTClassificationModel):
            return vector_to_array(col(probability_cols[0]))
        class_probs = dict.fromkeys(self.encoder.labels, lit(0.0))
        *positive_labels, last_label = get_class_order(self.encoder)
        remaining = lit(1.0)
        for label, name in zip(positive_labels, probability_cols, strict=True):
            binary_probs = vector_to_array(col(name))
            class_probs[label], remaining = (
                remaining * binary_probs[1],
                remaining * binary_probs[0],
            )
        class_probs[last_label] = remaining
        return array(*class_probs.values())


def get_class_order(encoder: ShareEncoder) -> list[str]:
    """Return the classes seen in training, most frequent first, to order the binary model chain.

    Each model separates one class from all later ones, so it trains on fewer rows than the previous
    model. This halves the work of one-vs-rest, and the conditional probabilities multiply to class
    probabilities that sum to 1.
    """
    sizes = dict(zip(encoder.labels, encoder.class_sizes))
    return sorted(filter(sizes.get, sizes), key=sizes.get, reverse=True)


def build_binary_training_sets(
    encoded: DataFrame, target: str, encoder: ShareEncoder
) -> list[DataFrame]:
    """Build a training set with a binary ``label`` per model in the ``get_class_order`` chain."""
    classes = get_class_order(encoder)
    target_col = column(target)
    return [
        _prepare_training_data(
            encoded.filter(target_col.isin(classes[i:])), target_col == label, 2
        )
        for i, label in enumerate(classes[:-1])
    ]


def fit_classifier(
    train: DataFrame,
    task: ClassificationTask,
    estimator: Estimator,
    balanced: bool = False,
) -> Classifier:
    """Fit the encoder and the model on ``train`` only."""
    encoder = ShareEncoder.fit(train, task)
    with cached(encoder.transform(train, [task.target])) as encoded:
        return fit_encoded(encoded, task.target, encoder, estimator, balanced)


def fit_encoded(
    encoded: DataFrame,
    target: str,
    encoder: ShareEncoder,
    estimator: Estimator | None,
    balanced: bool = False,
) -> Classifier:
    """Fit on the encoder's already transformed training rows, which several models can reuse.

    With ``balanced``, rows are weighted by inverse class frequency. Returns the majority-class
    baseline if there is no estimator or there are fewer than two classes.
    """
    sizes = encoder.class_sizes
    n_classes = sum(n > 0 for n in sizes)
    if estimator is None or n_classes < 2:
        return Classifier(encoder)

    # Set up the checkpoint directory, which boosting uses to truncate its lineage.
    get_checkpoint_dir(encoded.sparkSession)
    label_idx = (
        array_position(literal_array(encoder.labels), column(target)) - 1
    ).cast("int")
    weights = [sum(sizes) / (n_classes * n) if balanced and n else 1.0 for n in sizes]
    weighted = encoded.withColumn(
        SAMPLE_WEIGHT, get(literal_array(weights, "double"), label_idx)
    )
    n_trees = (
        estimator.getNumTrees() if isinstance(estimator, RandomForestClassifier) else 1
    )
    max_partitions = sum(sizes) * n_trees // _MIN_TASK_ROWS + 1

    def fit_model(df: DataFrame, probability_col: str) -> Model:
        model = (
            estimator.copy()
            .setWeightCol(SAMPLE_WEIGHT)
            .fit(df.coalesce(max_partitions))
        )
        return (
            model.setProbabilityCol(probability_col)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )

    if isinstance(estimator, GBTClassifier):
        datasets = build_binary_training_sets(weighted, target, encoder)
    else:
        datasets = [
            _prepare_training_data(
                weighted.filter(label_idx >= 0), label_idx, len(sizes)
            )
        ]
    jobs = {
        i: partial(fit_model, df, f"_probability{i}") for i, df in enumerate(datasets)
    }
    return Classifier(
        encoder, list(run_concurrently(encoded.sparkSession, jobs).values())
    )


def _prepare_training_data(
    weighted: DataFrame, label: Column, n_classes: int
) -> DataFrame:
    # Declaring the number of classes saves MLlib a pass and preserves classes that have no rows.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    label = label.cast("double").alias("label", metadata=metadata)
    return weighted.select(label, "features", SAMPLE_WEIGHT)
