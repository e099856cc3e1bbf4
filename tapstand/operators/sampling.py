"""Split and rebalance labelled examples. Each example has one row, a unique key and a label.

Every pseudo-random choice is derived from a hash of the key, so results are deterministic across
runs, under any partitioning, and when Spark recomputes a lost partition.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapstand.functions import column, finite, quoted
from tapstand.operators.encoding import fit_scales
from tapstand.operators.neighbours import nearest_neighbours
from tapstand.operators.ordering import rank_rows
from tapstand.session import run_concurrently, shuffle_partitions
from tapstand.sources.scratch import checkpoint

TRAIN, HOLDOUT = "train", "holdout"
MAX_CLASSES = 100

_BUCKET_BITS = 10
_FRACTION_BITS = 53


def draw(*inputs: Column | str, seed: int | str = 0) -> Column:
    """Hash the inputs and seed to a deterministic pseudo-random 64-bit integer."""
    return xxhash64(lit(str(seed)), *map(column, inputs))


def uniform(*inputs: Column | str, seed: int | str = 0) -> Column:
    """Hash the inputs and seed to a deterministic pseudo-random number in [0, 1)."""
    bits = shiftrightunsigned(draw(*inputs, seed=seed), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def assign_folds(df: DataFrame, key: str, n_folds: int, seed: int = 0) -> DataFrame:
    """Add ``fold_no``, from 1 to ``n_folds``, assigning examples to folds of roughly equal size."""
    fold = pmod(draw(key, seed=f"fold {seed}"), lit(n_folds)) + 1
    return df.withColumn("fold_no", fold.cast("int"))


def train_test_split(
    df: DataFrame,
    key: str,
    fraction: float = 0.2,
    seed: int = 0,
    stratify: str | None = None,
) -> DataFrame:
    """Add ``subset``, set to ``holdout`` for ``fraction`` of the examples and ``train`` otherwise.

    By default each example is assigned independently, so its subset is stable as the table grows.
    With ``stratify``, exactly ``fraction`` of each class in that column is held out, rounded down.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    if stratify is None:
        is_holdout = uniform(key, seed=f"split {seed}") < fraction
    else:
        sampler = _StratifiedSampler(df, key, stratify, f"split {seed}")
        exact_fraction = Fraction(str(fraction))
        is_holdout = sampler.winners(
            {label: int(n * exact_fraction) for label, n in sampler.sizes.items()}
        )
    return df.withColumn("subset", when(is_holdout, HOLDOUT).otherwise(TRAIN))


def class_sizes(df: DataFrame, target: str) -> dict[object, int]:
    """Count the examples in each class."""
    rows = df.groupBy(column(target)).count().limit(MAX_CLASSES + 1).collect()
    _check_class_count(len(rows), target)
    return {label: n for label, n in rows if label is not None}


def class_weights(df: DataFrame, target: str, name: str = "weight") -> DataFrame:
    """Add weights that give every class the same total, and that sum to the number of examples."""
    sizes = class_sizes(df, target)
    weights = {
        label: sum(sizes.values()) / (len(sizes) * n) for label, n in sizes.items()
    }
    return df.withColumn(name, _lookup_by_class(target, weights, "double"))


def oversample(df: DataFrame, key: str, target: str, seed: int = 0) -> DataFrame:
    """Replicate examples as evenly as possible until every class matches the majority class size."""
    sampler = _StratifiedSampler(df, key, target, f"oversample {seed}")
    majority_size = max(sampler.sizes.values(), default=0)
    base_copies = {label: majority_size // n for label, n in sampler.sizes.items()}
    has_extra_copy = sampler.winners(
        {label: majority_size % n for label, n in sampler.sizes.items()}
    )
    copies = _lookup_by_class(target, base_copies, "long") + has_extra_copy.cast("long")
    return repeat_rows(df, copies, max(base_copies.values(), default=0) + 1).drop(
        "copy_no"
    )


def repeat_rows(
    df: DataFrame, copies: Column, max_copies: int, block_size: int = 1000
) -> DataFrame:
    """Repeat each row ``copies`` times, with a zero-based index in ``copy_no``.

    ``max_copies`` is an upper bound on ``copies``. If it exceeds ``block_size``, the copies are
    split into blocks and repartitioned first, so a tiny class is not exploded in one skewed task.
    """
    blocks_df = df.withColumn("_copies", copies).filter("_copies > 0")
    if max_copies > block_size:
        block_starts = explode(expr(f"sequence(0L, _copies - 1, {block_size}L)"))
        n_partitions = shuffle_partitions(df.sparkSession)
        blocks_df = blocks_df.withColumn("_first", block_starts).repartition(
            n_partitions
        )
    else:
        blocks_df = blocks_df.withColumn("_first", lit(0).cast("long"))
    copy_numbers = expr(f"sequence(_first, least(_first + {block_size}, _copies) - 1)")
    return blocks_df.withColumn("copy_no", explode(copy_numbers)).drop(
        "_copies", "_first"
    )


def synthetic_oversample(
    df: DataFrame,
    key: str,
    target: str,
    feature_cols: Sequence[str],
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Oversample each minority class to the majority class size with SMOTE (Chawla et al., 2002).

    Each synthetic example is interpolated at a random fraction ``gap`` between a base example and
    one of its ``k`` nearest same-class neighbours by z-scored ``feature_cols``. Missing values are
    imputed as 0, and base examples are chosen round-robin. Classes with fewer than two examples
    are skipped. Only the synthetic rows are returned.
    """
    imputed_features = [
        coalesce(finite(name), lit(0.0)).alias(name) for name in feature_cols
    ]
    examples = checkpoint(df.select(*quoted([key, target]), *imputed_features))
    sizes = class_sizes(examples, target)
    majority_size = max(sizes.values(), default=0)
    # Centring does not affect distances. Round std to 12 digits so summation order cannot break ties.
    z_scores = {
        f"_z{i}": column(name) / float(f"{std:.12g}")
        for i, (name, (_, std)) in enumerate(fit_scales(examples, feature_cols).items())
    }
    scaled_df = examples.withColumns(z_scores).select(
        column(key).alias("base_id"),
        column(target).alias("_label"),
        array(*quoted(feature_cols)).alias("_base"),
        *z_scores,
    )

    def build_class_pairs(label: object) -> DataFrame:
        class_df = scaled_df.filter(col("_label") == label)
        class_size = sizes[label]
        n_pairs = majority_size - sizes[label]
        return _pair_with_neighbours(
            class_df, list(z_scores), class_size, n_pairs, k, seed
        )

    minority_jobs = {
        label: partial(build_class_pairs, label)
        for label, n in sizes.items()
        if 2 <= n < majority_size
    }
    empty_pairs = scaled_df.limit(0).selectExpr(
        "_label",
        "0L AS seq_no",
        "base_id",
        "_base",
        "base_id AS neighbour_id",
        "_base AS _other",
    )
    pairs = reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, minority_jobs).values(),
        empty_pairs,
    )
    interpolated_features = [
        expr(f"_base[{i}] + gap * (_other[{i}] - _base[{i}])").alias(name)
        for i, name in enumerate(feature_cols)
    ]
    return pairs.withColumn(
        "gap", uniform("_label", "seq_no", seed=f"gap {seed}")
    ).select(
        col("_label").alias(target),
        "seq_no",
        "base_id",
        "neighbour_id",
        "gap",
        *interpolated_features,
    )


def _pair_with_neighbours(
    class_df: DataFrame,
    feature_cols: list[str],
    class_size: int,
    n_pairs: int,
    k: int,
    seed: int,
) -> DataFrame:
    """Sample ``n_pairs`` pairs of a base example and one of its ``k`` nearest neighbours."""
    random_order = [draw("base_id", seed=f"base {seed}"), "base_id"]
    bases = rank_rows(class_df, random_order, name="_turn").filter(
        col("_turn") <= n_pairs
    )
    candidates = class_df.selectExpr("base_id", "_base AS _other", *feature_cols)
    sorted_neighbours = sort_array(collect_list(struct("place", "neighbour", "_other")))
    # Request k + 1 neighbours because each example is its own nearest neighbour.
    neighbours = (
        nearest_neighbours(bases, candidates, feature_cols, k + 1, key="base_id")
        .filter("neighbour != base_id")
        .groupBy("base_id")
        .agg(F.slice(sorted_neighbours, 1, k).alias("_choices"))
    )
    copies = expr(f"({n_pairs}L - _turn) div {class_size}L + 1")
    repeated_df = repeat_rows(
        bases.drop(*feature_cols).join(neighbours, "base_id"),
        copies,
        n_pairs // class_size + 1,
    )
    neighbour_index = pmod(
        draw("_label", "seq_no", seed=f"neighbour {seed}"), size("_choices")
    )
    return (
        repeated_df.withColumn("seq_no", col("_turn") + col("copy_no") * class_size)
        .withColumn("_chosen", get("_choices", neighbour_index.cast("int")))
        .selectExpr(
            "_label",
            "seq_no",
            "base_id",
            "_base",
            "_chosen.neighbour AS neighbour_id",
            "_chosen._other AS _other",
        )
    )


class _StratifiedSampler:
    """Samples an exact number of examples from each class without sorting a whole class.

    The examples with the lowest key hashes are selected. Hashes are uniform, so a histogram of
    their leading bits locates the small bucket containing the cutoff. Only that bucket is ranked.
    """

    def __init__(self, df: DataFrame, key: str, target: str, seed: str):
        self._target = target
        self._draw = draw(key, seed=seed)
        hashed_df = df.select(
            column(target).alias("label"), self._draw.alias("draw")
        ).dropna()
        bucket = shiftright("draw", 64 - _BUCKET_BITS)
        self._tickets = hashed_df.withColumn("bucket", bucket)
        counts = self._tickets.groupBy("label", "bucket").count()
        self._buckets = defaultdict(list)
        for label, bucket_id, n in sorted(
            counts.limit(MAX_CLASSES * 2**_BUCKET_BITS + 1).collect()
        ):
            self._buckets[label].append((bucket_id, n))
        _check_class_count(len(self._buckets), target)
        self.sizes = {
            label: sum(n for _, n in bucket_counts)
            for label, bucket_counts in self._buckets.items()
        }

    def winners(self, sample_sizes: Mapping[object, int]) -> Column:
        """Return a predicate that selects exactly ``sample_sizes[label]`` examples of each class."""
        cutoff_buckets, cutoff_ranks = {}, {}
        for label, remaining in sample_sizes.items():
            for bucket_id, n in self._buckets[label]:
                if 0 < remaining <= n:
                    cutoff_buckets[label], cutoff_ranks[label] = bucket_id, remaining
                remaining -= n
        in_cutoff_bucket = col("bucket") == _lookup_by_class(
            "label", cutoff_buckets, "long"
        )
        candidates = checkpoint(self._tickets.filter(in_cutoff_bucket))
        cutoff_rows = rank_rows(candidates, ["draw"], by=["label"]).filter(
            col("place") == _lookup_by_class("label", cutoff_ranks, "long")
        )
        thresholds = {row.label: row.draw for row in cutoff_rows.collect()}
        return coalesce(
            self._draw <= _lookup_by_class(self._target, thresholds, "long"), lit(False)
        )


def _lookup_by_class(
    target: str, values: Mapping[object, object], data_type: str
) -> Column:
    cases = [when(column(target) == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None)).cast(data_type)


def _check_class_count(count: int, target: str) -> None:
    if count > MAX_CLASSES:
        raise ValueError(
            f"{target} has more than {MAX_CLASSES} values and is not a class label"
        )
