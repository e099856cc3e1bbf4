"""Encode raw numeric and categorical columns as the feature vector used by all classifiers."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tapstand.functions import column, finite, literal_array, quote, quoted
from tapstand.operators.cleaning import stringify
from tapstand.operators.joins import union_tagged
from tapstand.operators.lookup import Lookup
from tapstand.operators.reshape import conditional_frequencies
from tapstand.operators.selection import columns_of_kind, require_columns
from tapstand.session import run_concurrently
from tapstand.sources.files import Location
from tapstand.sources.scratch import cached, scratch_table
from tapstand.sources.tables import read_table, write_table

MIN_CATEGORY_ROWS = 30

_PRIOR_ROWS = 20


@dataclass(frozen=True)
class ClassificationTask:
    """A task that predicts the ``target`` column, one of ``labels``, from the ``features`` columns.

    Categories with fewer than ``min_category_rows`` rows are treated as unseen to prevent target
    leakage.
    """

    features: Sequence[str]
    target: str
    labels: Sequence[str]
    min_category_rows: int = MIN_CATEGORY_ROWS


@dataclass
class ShareEncoder:
    """Target-encodes categorical columns as class shares and mean-imputes numeric columns.

    Unlike arbitrary indices, class shares order categories in a way that both trees and linear
    models can use. They are smoothed towards the class priors (Micci-Barreca, 2001), which are also
    the fallback for unseen categories. ``counts`` is a materialised table of any size, with the
    class counts per ``column_name`` and ``value``.
    """

    labels: list[str]
    class_sizes: list[int]
    means: dict[str, float]
    categorical: list[str]
    counts: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, task: ClassificationTask) -> "ShareEncoder":
        """Fit an encoder on all rows of ``train``."""
        return cls.fit_each(train, task, [lit(True)])[0]

    @classmethod
    def fit_each(
        cls, examples: DataFrame, task: ClassificationTask, subsets: Sequence[Column]
    ) -> list["ShareEncoder"]:
        """Fit one encoder per filter condition on its matching rows only, sharing the scans."""
        require_columns(examples, [*task.features, task.target])
        numeric = [
            name
            for name in columns_of_kind(examples, "numeric")
            if name in task.features
        ]
        categorical = [name for name in task.features if name not in numeric]
        masks = [
            [cond & (column(task.target) == c) for c in task.labels] for cond in subsets
        ]

        totals = examples.select(
            [
                struct(
                    array(*map(count_if, class_masks)),
                    array(*[avg(when(cond, finite(name))) for name in numeric]),
                )
                for cond, class_masks in zip(subsets, masks)
            ]
        )
        counts = _count_categories(examples, categorical, masks)
        frequent = counts.filter(col("n_rows") >= task.min_category_rows)
        jobs = {"totals": totals.first, "counts": partial(scratch_table, frequent)}
        results = run_concurrently(examples.sparkSession, jobs)
        return [
            cls(
                labels=list(task.labels),
                class_sizes=sizes,
                means={name: mean or 0.0 for name, mean in zip(numeric, means)},
                categorical=categorical,
                counts=results["counts"].filter(col("subset") == subset).drop("subset"),
            )
            for subset, (sizes, means) in enumerate(results["totals"])
        ]

    @property
    def class_shares(self) -> list[float]:
        """The class priors of the training set, or a uniform distribution if it was empty."""
        total = sum(self.class_sizes)
        return [n / total if total else 1 / len(self.labels) for n in self.class_sizes]

    @property
    def shares(self) -> DataFrame:
        """Smoothed class ``shares`` per category. They sum to 1, so the first class is dropped."""
        smoothed = [
            (col("counts")[i] + _PRIOR_ROWS * prior) / (col("n_rows") + _PRIOR_ROWS)
            for i, prior in enumerate(self.class_shares)
        ]
        return self.counts.withColumn("shares", array(*smoothed[1:])).drop("counts")

    @property
    def inputs(self) -> list[tuple[str, str]]:
        """The source column and description of each element of the feature vector."""
        numeric = [(name, "value") for name in self.means]
        shares = [
            (c, f"share of {label}")
            for c in self.categorical
            for label in self.labels[1:]
        ]
        return numeric + shares

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the ``features`` vector. No rows are dropped."""
        imputed = array(
            *[coalesce(finite(c), lit(mean)) for c, mean in self.means.items()]
        )
        passthrough = struct(*quoted(keep), imputed.alias("_numbers")).alias("_kept")
        stringified = stringify(
            df.select(passthrough, *quoted(self.categorical)), self.categorical
        )
        encoded = self._lookup.translate(stringified, self.categorical, "shares")
        priors = literal_array(self.class_shares[1:], "double")
        parts = [
            "_kept._numbers",
            *[f"coalesce({quote(c)}, _overall)" for c in self.categorical],
        ]
        vector = array_to_vector(expr(f"concat({', '.join(parts)})")).alias("features")
        keep_cols = [f"_kept.{quote(name)}" for name in keep]
        return encoded.withColumn("_overall", priors).select(*keep_cols, vector)

    def save(self, path: str) -> None:
        """Write the encoder to a directory."""
        write_table(self.counts, f"{path}/category_counts")
        fields = ("labels", "class_sizes", "means", "categorical")
        settings = json.dumps({name: getattr(self, name) for name in fields})
        Location(self.counts.sparkSession, f"{path}/encoder.json").create(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShareEncoder":
        settings = json.loads(Location(spark, f"{path}/encoder.json").read_text())
        return cls(**settings, counts=read_table(spark, f"{path}/category_counts"))

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.shares)


@contextmanager
def transformed_by_each(
    encoders: Sequence[ShareEncoder], df: DataFrame, keep: Sequence[str]
) -> Iterator[list[DataFrame]]:
    """Yield the ``transform`` output of each encoder. All must be fitted for the same task.

    Categories are looked up once for all encoders and cached for the duration of the ``with``
    block. Feature vectors are assembled from the cache on read, with no further lookup or join.
    """
    numeric = list(encoders[0].means)
    categorical = encoders[0].categorical
    lookup = Lookup(scratch_table(_concat_class_shares(encoders)))
    numeric_values = (
        array(*map(finite, numeric)).cast("array<double>").alias("_numbers")
    )
    passthrough = struct(*quoted(keep), numeric_values).alias("_kept")
    stringified = stringify(df.select(passthrough, *quoted(categorical)), categorical)

    def build_vector(encoder_idx: int, encoder: ShareEncoder) -> Column:
        priors = encoder.class_shares[1:]
        share_indices = range(
            encoder_idx * len(priors), (encoder_idx + 1) * len(priors)
        )
        exprs = [f"_kept._numbers[{i}]" for i in range(len(numeric))]
        exprs += [f"{quote(name)}[{i}]" for name in categorical for i in share_indices]
        defaults = [*encoder.means.values(), *priors * len(categorical)]
        inputs = ", ".join(
            f"coalesce({x}, double('{fill!r}'))" for x, fill in zip(exprs, defaults)
        )
        return array_to_vector(expr(f"array({inputs})")).alias("features")

    with cached(
        lookup.translate_narrowly(stringified, categorical, "shares")
    ) as narrow:
        encoded = lookup.widen(narrow, categorical, "shares")
        keep_cols = [f"_kept.{quote(name)}" for name in keep]
        yield [
            encoded.select(*keep_cols, build_vector(*pair))
            for pair in enumerate(encoders)
        ]


def _concat_class_shares(encoders: Sequence[ShareEncoder]) -> DataFrame:
    """Concatenate the encoders' ``shares``, in order, into one array per column and value."""
    unioned = union_tagged(
        {str(i): encoder.shares for i, encoder in enumerate(encoders)}, "owner"
    )
    share_arrays = [
        coalesce(
            F.max(when(col("owner") == str(i), col("shares"))),
            literal_array(encoder.class_shares[1:], "double"),
        )
        for i, encoder in enumerate(encoders)
    ]
    return unioned.groupBy("column_name", "value").agg(
        F.max("n_rows").alias("n_rows"), concat(*share_arrays).alias("shares")
    )


def _count_categories(
    examples: DataFrame, cols: Sequence[str], masks: Sequence[Sequence[Column]]
) -> DataFrame:
    """Compute the class ``counts`` and their total ``n_rows`` per ``subset``, column and value."""
    aliases = [
        [f"_n{s}_{c}" for c in range(len(class_masks))]
        for s, class_masks in enumerate(masks)
    ]
    conditions = dict(zip(chain(*aliases), chain(*masks)))
    subset_structs = ", ".join(
        f"struct({s} AS subset, array({', '.join(names)}) AS counts, {' + '.join(names)} AS n_rows)"
        for s, names in enumerate(aliases)
    )
    frequencies = conditional_frequencies(stringify(examples, cols), cols, conditions)
    return frequencies.selectExpr(
        "column_name", "value", f"inline(array({subset_structs}))"
    )
