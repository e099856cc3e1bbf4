"""Interpolated Kneser-Ney character models of several languages (Chen and Goodman, 1998).

Spark derives the lower orders, discounts and context totals from counts of 4-grams. No n-gram is
ever pruned, and the size of the models only determines where they are stored:

* Small models are broadcast in full to every task, as sorted arrays of n-gram hashes.
* Larger models stay in a table. Tasks get a sorted array of costs for the most frequent 4-grams,
  and the rest, which make up a small share of any text, are scored with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
)

from tapstand.functions.columns import literal_array
from tapstand.llm.letters import SYMBOL_BITS
from tapstand.operators.joins import join_materialized
from tapstand.sources.scratch import scratch_table
from tapstand.sources.tables import create_small_df

ORDER = 4

# N-grams are packed into 64 bits, last symbol in the lowest bits. Mask n keeps the last n symbols.
_SUFFIX_MASKS = [(1 << SYMBOL_BITS * n) - 1 for n in range(ORDER)] + [-1]
# Multiplying by an odd number permutes 64-bit values, so n-gram hashes never collide.
_HASH_FACTOR = 0x2545F4914F6CDD1D
_UNIFORM = 0.5**SYMBOL_BITS
_MIN_BACKOFF_WEIGHT = 2.0**-52


class SortedHashes(NamedTuple):
    """A lookup table keyed by n-gram hash and sorted for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "SortedHashes":
        hashes = ngrams * _HASH_FACTOR
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def find(self, queries: "SortedHashes", default: float) -> np.ndarray:
        """Look up the n-grams in ``queries``, whose values are their indices in the result."""
        indices = np.searchsorted(self.hashes[:-1], queries.hashes)
        result = np.empty(len(indices), np.float32)
        is_present = self.hashes[indices] == queries.hashes
        result[queries.values] = np.where(is_present, self.values[indices], default)
        return result


class NgramLevel(NamedTuple):
    """Discounted probabilities and context backoff weights for one order of one language."""

    discounted: SortedHashes
    left_over: SortedHashes


@dataclass(frozen=True)
class FullNgramModels:
    """Complete models, with every order of every language, that can score any n-gram."""

    languages: list[str]
    levels: dict[tuple[str, int], NgramLevel]

    def bits(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the cost in bits of each n-gram's last symbol."""
        return (-np.log2(probs) for probs in self._probabilities(ngrams, ORDER))

    def _probabilities(self, ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
        if order == 0:
            yield from (np.full(len(ngrams), _UNIFORM) for _ in self.languages)
            return
        suffixes, suffix_indices = distinct(ngrams & _SUFFIX_MASKS[order - 1])
        queries = SortedHashes.of(ngrams, np.arange(len(ngrams)))
        contexts = SortedHashes.of(ngrams >> SYMBOL_BITS, np.arange(len(ngrams)))
        for language, lower_probs in zip(
            self.languages, self._probabilities(suffixes, order - 1)
        ):
            probs = lower_probs[suffix_indices]
            if level := self.levels.get((language, order)):
                probs *= level.left_over.find(contexts, 1.0)
                probs += level.discounted.find(queries, 0.0)
            yield probs


@dataclass(frozen=True)
class FrequentNgramCosts:
    """Costs in bits of the most frequent n-grams, with one column of ``prices`` per language."""

    prices: SortedHashes

    def bits(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield costs like ``FullNgramModels.bits``, but with zero for missing n-grams."""
        indices, is_present = self.locate(ngrams)
        return (
            costs[indices].astype(float) * is_present for costs in self.prices.values.T
        )

    def locate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's binary search index and whether it is present at that index."""
        hashes = ngrams * _HASH_FACTOR
        indices = np.searchsorted(self.prices.hashes[:-1], hashes)
        return indices, self.prices.hashes[indices] == hashes


@dataclass(frozen=True)
class CharacterModels:
    """The ``arrays`` sent to tasks, plus the full model ``table`` if the arrays are partial."""

    languages: list[str]
    arrays: FullNgramModels | FrequentNgramCosts
    table: DataFrame | None = None


def fit_character_models(counts: DataFrame, broadcast_limit: int) -> CharacterModels:
    """Fit models from a materialized table of counts ``n`` by ``lang`` and ``gram``.

    The arrays hold at most ``broadcast_limit`` n-grams in total, or one per language if greater.
    """
    ngrams = scratch_table(_kneser_ney_counts(counts))
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    levels = (
        ngrams.groupBy("lang", "order").agg(n1 / (n1 + 2 * n2), count("*")).collect()
    )
    languages = sorted({level.lang for level in levels})
    schema = "lang string, order int, discount double, n_grams long"
    discounted = ((col("count") - col("discount")) / col("total")).alias("discounted")
    entries = ngrams.join(
        create_small_df(counts.sparkSession, levels, schema), ["lang", "order"]
    )
    entries = entries.select("lang", "order", "suffix", discounted)
    if sum(ngram_count for *_, ngram_count in levels) <= broadcast_limit:
        return CharacterModels(
            languages, FullNgramModels(languages, _collect_levels(entries))
        )

    table = scratch_table(_build_model_table(entries))
    by_frequency = (
        counts.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(desc("n"), "gram")
    )
    most_frequent = scratch_table(
        by_frequency.limit(max(broadcast_limit // len(languages), 1))
    )
    scored = score_ngrams(most_frequent, table, languages).toArrow()
    bits = pc.list_flatten(scored["bits"]).to_numpy().reshape(-1, len(languages))
    costs = SortedHashes.of(scored["gram"].to_numpy(), bits)
    return CharacterModels(languages, FrequentNgramCosts(costs), table)


def score_ngrams(
    ngrams: DataFrame, table: DataFrame, languages: list[str]
) -> DataFrame:
    """Return each distinct ``gram`` with its cost in ``bits`` for each of the ``languages``."""
    ngram, orders = col("gram"), range(1, ORDER + 1)

    def compute_bits(language: Column) -> Column:
        def get_value(part: int, default: float) -> Column:
            by_language = try_element_at("parts", lit(part))
            return coalesce(try_element_at(by_language, language), lit(default))

        prob = lit(_UNIFORM)
        for order in orders:
            prob = prob * get_value(-order, 1.0) + get_value(order, 0.0)
        return (-log2(prob)).cast("float")

    keys = concat(
        *[_ngram_keys(lit(n), ngram.bitwiseAND(_SUFFIX_MASKS[n])) for n in orders]
    )
    queries = ngrams.select(ngram).distinct().select(ngram, inline(keys))
    # The empty context always matches, so the join drops no n-grams.
    matched = join_materialized(queries, table, ["part", "key"], salt=ngram)
    parts = map_from_entries(collect_list(struct("part", "by_language"))).alias("parts")
    bits = transform(literal_array(languages), compute_bits).alias("bits")
    return matched.groupBy(ngram).agg(parts).select(ngram, bits)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and which of them each value is."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _kneser_ney_counts(counts: DataFrame) -> DataFrame:
    """Compute raw counts for the highest order and continuation counts for the lower orders."""
    masks = literal_array(_SUFFIX_MASKS, "long")
    order = col("order")
    orders = explode(sequence(lit(1), lit(ORDER)))
    suffix, extended = (
        col("gram").bitwiseAND(get(masks, n)) for n in (order, order + 1)
    )
    ngrams = (
        counts.filter("n > 0")
        .withColumn("order", orders)
        .groupBy("lang", "order", suffix.alias("suffix"))
        .agg(F.sum("n").alias("uses"), count_distinct(extended).alias("count"))
        .withColumn("count", when(order == ORDER, col("uses")).otherwise(col("count")))
    )
    # Window partitions are bounded: a context has at most one row per symbol of the alphabet.
    context_window = Window.partitionBy(
        "lang", "order", shiftright("suffix", SYMBOL_BITS)
    )
    return ngrams.withColumn("total", F.sum("count").over(context_window))


def _collect_levels(entries: DataFrame) -> dict[tuple[str, int], NgramLevel]:
    levels = {}
    for level, rows in entries.toArrow().to_pandas().groupby(["lang", "order"]):
        suffixes = rows["suffix"].to_numpy()
        discounted = rows["discounted"].to_numpy()
        contexts, context_indices = distinct(suffixes >> SYMBOL_BITS)
        backoff_weights = (1 - np.bincount(context_indices, discounted)).clip(
            _MIN_BACKOFF_WEIGHT
        )
        levels[level] = NgramLevel(
            SortedHashes.of(suffixes, discounted.astype(np.float32)),
            SortedHashes.of(contexts, backoff_weights.astype(np.float32)),
        )
    return levels


def _build_model_table(entries: DataFrame) -> DataFrame:
    """Build a row per n-gram and context, with ``NgramLevel`` values in a ``by_language`` map."""
    mass = F.sum("discounted")
    value = when(col("part") > 0, mass).otherwise(
        greatest(1 - mass, lit(_MIN_BACKOFF_WEIGHT))
    )
    return (
        entries.select(
            "lang", "discounted", inline(_ngram_keys(col("order"), col("suffix")))
        )
        .groupBy("part", "key", "lang")
        .agg(value.alias("value"))
        .groupBy("part", "key")
        .agg(
            map_from_entries(collect_list(struct("lang", "value"))).alias("by_language")
        )
    )


def _ngram_keys(order: Column, suffix: Column) -> Column:
    """Build the join keys for an n-gram (``part = order``) and its context (``part = -order``)."""
    pairs = (order, suffix), (-order, shiftright(suffix, SYMBOL_BITS))
    return array(*[struct(part.alias("part"), key.alias("key")) for part, key in pairs])
