"""Out-of-fold target encoding for categorical columns, avoiding target leakage.

Class shares are smoothed towards the global priors (Micci-Barreca, 2001), and each training row is
encoded using only the other folds. All categories are kept, regardless of frequency.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    split,
    substring_index,
    try_divide,
    when,
)

from tapstand.functions import column, literal_array, quoted, text_array
from tapstand.operators.lookup import Lookup, column_sizes
from tapstand.operators.reshape import conditional_frequencies
from tapstand.sources.scratch import scratch_table


class TargetEncoder:
    """Target encoder for the string columns ``cols``, fitted on per-fold class counts in one pass.

    ``classes`` maps output column suffixes to labels. ``fold`` gives a training row's fold index,
    in ``[0, n_folds)``. ``smoothing`` is the weight of the prior, expressed as a row count.
    """

    def __init__(
        self,
        train: DataFrame,
        cols: Sequence[str],
        target: str,
        classes: Mapping[str, str],
        fold: Column,
        n_folds: int,
        smoothing: float,
    ):
        self.cols = list(cols)
        self.classes = list(classes)
        self.smoothing = smoothing
        self.n_folds = n_folds
        count_cols = [
            [f"_n{f}_{c}" for f in range(n_folds)] for c in range(len(classes))
        ]
        conditions = {
            fold_cols[fold_idx]: (fold == fold_idx) & (column(target) == label)
            for fold_cols, label in zip(count_cols, classes.values())
            for fold_idx in range(n_folds)
        }
        counts_df = conditional_frequencies(train, cols, conditions).withColumns(
            {
                "n_rows": expr(" + ".join(conditions)),
                "counts": _out_of_fold_counts(count_cols),
            }
        )
        stored_cols = ["column_name", "value", "n_rows", "counts"]
        is_first_col = col("column_name") == cols[0]
        totals = [
            F.sum(when(is_first_col, col(name))).alias(name) for name in conditions
        ]
        sizes = column_sizes(counts_df.select(stored_cols), cols).alias("sizes")
        observation = Observation()
        self._counts = scratch_table(
            counts_df.observe(observation, sizes, *totals).select(stored_cols)
        )
        metrics = observation.get
        self._sizes = metrics["sizes"]
        self._totals = [
            [metrics[name] or 0 for name in fold_cols] for fold_cols in count_cols
        ]

    def shares(self) -> DataFrame:
        """Return ``n_rows`` and ``shares`` over all folds for each ``column_name`` and ``value``.

        Rows with a null ``value`` hold the global priors, used as the fallback for unseen values.
        """
        fallback_cols = explode(literal_array(self.cols)).alias("column_name"), lit(
            0
        ).alias("n_rows")
        counts_df = self._counts.dropna(subset="value").unionByName(
            self._counts.sparkSession.range(1).select(*fallback_cols),
            allowMissingColumns=True,
        )
        no_fold = lit(self.n_folds)
        counts_df = counts_df.withColumn(
            "counts", self._evidence(col("counts"), no_fold)
        )
        shares = array(*self._smoothed(col("counts"), self._overall(no_fold)))
        return counts_df.select(
            "column_name", "value", "n_rows", shares.alias("shares")
        )

    def transform(self, df: DataFrame, fold: Column) -> DataFrame:
        """Replace each column with one encoding per class, excluding the row's own fold, if any."""
        passthrough_cols = quoted(df.drop(*self.cols).columns)
        row_fold = col("_fold")
        fold = fold.cast("int")
        is_valid_fold = fold.between(0, self.n_folds - 1)
        with_fold = df.withColumn(
            "_fold", when(is_valid_fold, fold).otherwise(self.n_folds)
        )
        with_counts = Lookup(self._counts, self._sizes).translate(
            with_fold, self.cols, "counts"
        )

        # Use an array transform; per-column expressions would be too large for the JVM to compile.
        class_counts = self._as_evidence(self.cols, row_fold)
        smoothed = F.transform(
            class_counts, lambda n: array(*self._smoothed(n, col("_overall")))
        )
        with_priors = with_counts.withColumn("_overall", self._overall(row_fold))
        encoded_cols = [
            col("_shares")[col_idx][class_idx].alias(f"{c}_{name}")
            for col_idx, c in enumerate(self.cols)
            for class_idx, name in enumerate(self.classes)
        ]
        return with_priors.withColumn("_shares", smoothed).select(
            *passthrough_cols, *encoded_cols
        )

    def _overall(self, fold: Column) -> Column:
        out_of_fold_totals = [
            [sum(fold_counts) - fold_counts[f] for fold_counts in self._totals]
            for f in range(self.n_folds)
        ]
        priors = [
            [n / sum(counts) if any(counts) else 1 / len(counts) for n in counts]
            for counts in [
                *out_of_fold_totals,
                [sum(fold_counts) for fold_counts in self._totals],
            ]
        ]
        return literal_array(priors, "array<double>")[fold]

    def _smoothed(self, class_counts: Column, priors: Column) -> list[Column]:
        counts = [class_counts[i] for i in range(len(self.classes))]
        total_weight = sum(counts) + self.smoothing
        return [
            coalesce(
                try_divide(n + self.smoothing * priors[i], total_weight), priors[i]
            )
            for i, n in enumerate(counts)
        ]

    def _as_evidence(self, cols: Sequence[str], fold: Column) -> Column:
        """Apply ``_evidence`` to each column's serialized counts and return an array of results."""
        return F.transform(
            text_array(cols), lambda counts: self._evidence(counts, fold)
        )

    def _evidence(self, counts: Column, fold: Column) -> Column:
        """Parse the out-of-fold class counts for ``fold``. Pass ``n_folds`` to use all folds."""
        # ``split_part`` would compile a regular expression for every cell.
        prefix = call_function("substring_index", counts, lit(";"), fold + 1)
        entry = substring_index(prefix, ";", -1)
        return _numbers(
            when(entry != "", entry).otherwise(substring_index(counts, ";", -1))
        )


def _out_of_fold_counts(count_cols: Sequence[Sequence[str]]) -> Column:
    """Serialize a value's out-of-fold class counts, then its totals, e.g. ``;0,0,2;1,0,0;1,0,2``.

    ``count_cols`` is indexed by class, then fold. A fold without the value is left blank, as its
    entry would equal the totals. Most counts are one digit, so strings are far smaller than arrays.
    """
    counts = [[col(name) for name in fold_cols] for fold_cols in count_cols]
    totals = [sum(fold_counts) for fold_counts in counts]

    def serialize_fold(in_fold: Sequence[Column]) -> Column:
        out_of_fold = concat_ws(",", *[total - n for total, n in zip(totals, in_fold)])
        return when(sum(in_fold) > 0, out_of_fold).otherwise("")

    return concat_ws(";", *map(serialize_fold, zip(*counts)), concat_ws(",", *totals))


def _numbers(text: Column) -> Column:
    return split(text, ",").cast("array<long>")
