"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Toxic text often mentions an identity group, so a naive classifier learns that the identity term
itself is toxic. To reduce this bias, each labelled sentence that mentions a group is rewritten with
other identity terms, and training penalises the resulting change in logit.

The model is a logistic regression on words and word stems. Term weights are non-negative, so benign
words cannot offset toxic ones.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    log,
    size,
    try_divide,
    when,
    xxhash64,
)

from tapstand.functions import column
from tapstand.llm.batches import (
    to_list_array,
    iter_text_chunks,
    map_text_batches,
    apply_text_udf,
    sanitize_text,
)
from tapstand.llm.letters import WORD_SEPARATOR, encode_symbols, symbol_table
from tapstand.operators.selection import compute_once
from tapstand.sources.scratch import scratch_table

MAX_EXAMPLES = 40_000
LOCAL_COUNTS = 8_000_000
THRESHOLD = 0.5

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "transgender"),
    ("boys", "girls", "men", "women"),
    ("boy", "girl", "man", "woman"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)

_STEM_LETTERS = (4, 6)
_HASH_BASE = 0x9E3779B97F4A7C15
# Long texts are prone to spurious matches, so length beyond this word count is a feature.
_USUAL_WORDS = 256
# Critical value of the G-test at p = 0.01.
_LEAST_EVIDENCE = 6.63
_STEPS_PER_PHASE = (60, 120, 500)
_PART_ROWS = 4096
_FEATURES = "places array<int>, values array<float>"


class ToxicityModel(NamedTuple):
    """Hashed ``terms``, and ``weights`` for the terms, the length feature and the intercept."""

    terms: np.ndarray
    weights: np.ndarray


class _Matrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with column indices in ``places``."""

    n_rows: int
    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.RecordBatch | pa.Table) -> "_Matrix":
        sizes = pc.list_value_length(features["places"]).to_numpy()
        rows = np.repeat(np.arange(len(features), dtype=np.int32), sizes)
        cols, values = (
            pc.list_flatten(features[n]).to_numpy() for n in ("places", "values")
        )
        return cls(len(features), rows, cols, values)

    def only(self, mask: np.ndarray) -> "_Matrix":
        """Keep only the entries in the columns selected by ``mask``."""
        indices = np.flatnonzero(mask[self.places])
        return _Matrix(
            self.n_rows, self.rows[indices], self.places[indices], self.values[indices]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.places], self.n_rows)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.places, self.values * vector[self.rows], width)

    def curvature(self, row_bounds: np.ndarray | float, width: int) -> np.ndarray:
        """Return a diagonal upper bound on the Hessian, given per-row second-derivative bounds."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.transposed_times(
            row_bounds * abs_matrix.times(np.ones(width)), width
        )


_Summand = Callable[[_Matrix, np.ndarray], np.ndarray]


class _LocalExamples(NamedTuple):
    """Features and labels on the driver, batched to avoid large temporary arrays."""

    parts: list[tuple[_Matrix, np.ndarray]]

    def only(self, mask: np.ndarray) -> "_LocalExamples":
        return _LocalExamples([(x.only(mask), y) for x, y in self.parts])

    def total(self, batch_fn: _Summand) -> np.ndarray:
        return sum(batch_fn(x, y) for x, y in self.parts)


class _StoredExamples(NamedTuple):
    """Distributed features and labels. Each task returns only its partial sum to the driver."""

    table: DataFrame
    is_kept: np.ndarray

    def only(self, mask: np.ndarray) -> "_StoredExamples":
        return _StoredExamples(self.table, self.is_kept & mask)

    def total(self, batch_fn: _Summand) -> np.ndarray:
        mask = self.is_kept

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = sum(
                batch_fn(_Matrix.of(b).only(mask), b["toxic"].to_numpy())
                for b in batches
            )
            if np.ndim(subtotal):
                yield pa.record_batch({"sums": to_list_array([subtotal], pa.float64())})

        subtotals = self.table.mapInArrow(
            sum_partition, "sums array<double>"
        ).toArrow()["sums"]
        return sum(subtotal.values.to_numpy() for subtotal in subtotals)


_Examples = _LocalExamples | _StoredExamples


def fit_toxicity(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sparsity: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    local_counts: int = LOCAL_COUNTS,
) -> ToxicityModel:
    """Fit on the full texts of up to ``max_examples`` labelled keys, sampled by hash.

    Spark counts every term significantly associated with toxicity, and these are only pruned during
    fitting. ``fairness`` scales the penalty on squared logit changes per identity mention, and
    ``sparsity`` scales the L1 penalty. Both are relative to a single example's log loss.

    ``local_counts`` limits the feature entries collected to the driver, at about 32 bytes each.
    Above it, each optimisation step runs as a Spark job, which is slower but gives the same model.

    Null keys and labels are ignored, a key with conflicting labels is treated as toxic, and
    examples are deduplicated. The empty string is always added as a non-toxic example, so a model
    fitted without labels flags nothing.
    """
    examples = scratch_table(
        _sample_examples(df, labels, key, text, label, max_examples)
    )
    terms = _select_terms(examples)
    deltas = _counterfactual_deltas(examples, terms, identity_terms).toArrow()
    weights = _minimise_loss(
        _featurize_examples(examples, terms, local_counts),
        _Matrix.of(deltas),
        fairness * deltas["mentions"].to_numpy(),
        np.append(np.full(len(terms), sparsity), [0, 0]),
    )
    is_nonzero = weights[:-2] > 0
    return ToxicityModel(
        terms[is_nonzero], weights[np.append(is_nonzero, [True, True])]
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace a ``toxicity`` column that scores each full text from 0 to 1.

    Case, digits and punctuation are ignored. Nulls are scored as empty strings. Needs no shuffle.
    """
    table = symbol_table()

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _build_feature_matrix(texts, model.terms, table).times(model.weights)
            )
        )

    return compute_once(df, "toxicity", apply_text_udf(score, text, "double"))


def _extract_terms(
    chunks: list[str], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and chunk index of every word and stem, and the word count per chunk."""
    symbols, offsets = encode_symbols(chunks, table)
    ends = np.flatnonzero(symbols == WORD_SEPARATOR) + 1
    starts = ends - np.diff(ends, prepend=0)
    n_words = np.diff(np.searchsorted(starts, offsets))
    chunk_ids = np.repeat(np.arange(len(chunks)), n_words)

    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(symbols), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers * symbols + powers, out=sums[1:])

    # A word's hash includes its trailing separator, to distinguish it from an identical stem.
    spans = [(starts, ends, chunk_ids)]
    for stem_len in _STEM_LETTERS:
        long_enough = np.flatnonzero(ends - starts > stem_len)
        spans.append(
            (
                starts[long_enough],
                starts[long_enough] + stem_len,
                chunk_ids[long_enough],
            )
        )
    starts, ends, chunk_ids = map(np.concatenate, zip(*spans))
    return (
        ((sums[ends] - sums[starts]) * inverses[starts]).view(np.int64),
        chunk_ids,
        n_words,
    )


def _build_feature_matrix(
    texts: pa.Array, terms: np.ndarray, table: np.ndarray
) -> _Matrix:
    """Build one row per text: log-scaled term counts, the length feature and the intercept."""
    n_rows, width = len(texts), len(terms) + 2
    row_offsets = np.arange(n_rows) * width
    flat_indices = [row_offsets + width - 2, row_offsets + width - 1]
    n_words = np.zeros(n_rows)
    for rows, chunks in iter_text_chunks(texts):
        hashes, chunk_ids, words_per_chunk = _extract_terms(chunks, table)
        cols = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(cols >= 0)
        flat_indices.append(rows[chunk_ids[in_vocab]] * width + cols[in_vocab])
        np.add.at(n_words, rows, words_per_chunk)
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, cols, values = *np.divmod(flat_indices, width), np.log2(1 + counts)
    values[cols == width - 2] = -np.log2(np.maximum(n_words / _USUAL_WORDS, 1))
    return _Matrix(n_rows, rows, cols, values)


def _features_column(text: str, terms: np.ndarray) -> Column:
    table = symbol_table()

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts, terms, table)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        flat_arrays = [matrix.places.astype(np.int32), matrix.values.astype(np.float32)]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["places", "values"])

    return apply_text_udf(featurize, text, _FEATURES)


def _sample_examples(
    df: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_examples: int
) -> DataFrame:
    texts = df.select(column(key).alias("key"), sanitize_text(text).alias("text"))
    targets = labels.select(
        column(key).alias("key"), column(label).cast("boolean").alias("toxic")
    )
    targets = (
        targets.dropna().groupBy("key").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched = targets.join(texts.select("key").distinct(), "key", "left_semi")
    sampled = matched.orderBy(xxhash64("key"), "key").limit(max_examples)
    examples = texts.join(broadcast(sampled), "key").select("text", "toxic")
    return examples.union(df.sparkSession.sql("SELECT '', 0")).distinct()


def _select_terms(examples: DataFrame) -> np.ndarray:
    """Select the terms overrepresented in toxic texts, using the G-test (Dunning, 1993)."""
    table = symbol_table()

    def count_terms(batch: pa.RecordBatch) -> pa.Table:
        tables = []
        for rows, chunks in iter_text_chunks(batch["text"]):
            hashes, chunk_ids, _ = _extract_terms(chunks, table)
            tables.append(pa.table({"term": hashes, "row": rows[chunk_ids]}))
        pairs = (
            pa.concat_tables(tables)
            .group_by(["term", "row"], use_threads=False)
            .aggregate([])
        )
        pairs = pairs.append_column("toxic", pc.take(batch["toxic"], pairs["row"]))
        aggregations = [("toxic", "sum"), ("toxic", "count")]
        return pairs.group_by("term", use_threads=False).aggregate(aggregations)

    def log_likelihood(n_toxic: Column, texts: Column) -> Column:
        """Return the log likelihood of ``n_toxic`` out of ``texts`` at the observed rate."""
        parts = (n * log(try_divide(n, texts)) for n in (n_toxic, texts - n_toxic))
        return sum(coalesce(part, lit(0.0)) for part in parts)

    total_toxic, total_texts = map(
        lit, examples.agg(F.sum("toxic"), count("*")).first()
    )
    counts = map_text_batches(
        count_terms, examples, "term long, toxic_sum long, toxic_count long"
    )
    n_toxic = F.sum("toxic_sum")
    n_texts = F.sum("toxic_count")
    split_ll = log_likelihood(n_toxic, n_texts) + log_likelihood(
        total_toxic - n_toxic, total_texts - n_texts
    )
    g_statistic = 2 * (split_ll - log_likelihood(total_toxic, total_texts))
    is_overrepresented = (n_toxic > 1) & (n_toxic * total_texts > total_toxic * n_texts)
    scored = counts.groupBy("term").agg(
        when(is_overrepresented, g_statistic).alias("g")
    )
    significant = scored.filter(F.col("g") > _LEAST_EVIDENCE).select("term")
    return np.sort(significant.toArrow()["term"].to_numpy())


def _featurize_examples(
    examples: DataFrame, terms: np.ndarray, local_counts: int
) -> _Examples:
    """Compute features, collecting them to the driver only if they fit in ``local_counts``."""
    featurized = examples.withColumn("features", _features_column("text", terms))
    features = scratch_table(featurized.select("toxic", "features.*"))
    (n_entries,) = features.agg(F.sum(size("places"))).first()
    if n_entries > local_counts:
        return _StoredExamples(features, np.ones(len(terms) + 2, bool))
    batches = features.toArrow().combine_chunks().to_batches(_PART_ROWS)
    return _LocalExamples(
        [(_Matrix.of(batch), batch["toxic"].to_numpy()) for batch in batches]
    )


def _counterfactual_deltas(
    examples: DataFrame, terms: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the distinct feature deltas from substituting or removing an identity term."""
    table = symbol_table()
    substitutes = {
        name.lower(): [other for other in [*group, ""] if other != name]
        for group in identity_terms
        for name in group
    }
    identity_pattern = rf"(?:^|\PL)(?:{'|'.join(map(re.escape, substitutes))})(?:\PL|$)"

    def featurize(sentences: list[str]) -> list[Counter]:
        matrix = _build_feature_matrix(pa.array(sentences), terms, table)
        vectors = [Counter() for _ in sentences]
        for row, col, value in zip(*(array.tolist() for array in matrix[1:])):
            vectors[row][col] = value * (col < len(terms))
        return vectors

    def compute_deltas(batch: pa.RecordBatch) -> pa.Table:
        mentions, texts = Counter(), batch["text"]
        matched = texts.filter(
            pc.match_substring_regex(texts, identity_pattern, ignore_case=True)
        )
        for sentence in (
            pc.split_pattern_regex(matched, r"[.!?\n]+").flatten().to_pylist()
        ):
            words = re.findall(r"[^\W\d_]+", sentence.lower())
            for name in substitutes.keys() & words:
                names = [name, *substitutes[name]]
                variants = [
                    " ".join(n if word == name else word for word in words)
                    for n in names
                ]
                original, *counterfactuals = featurize(variants)
                for features in counterfactuals:
                    features.subtract(original)
                    if delta := sorted(entry for entry in features.items() if entry[1]):
                        mentions[tuple(zip(*delta))] += 1 / len(counterfactuals)
        rows = [
            {"places": p, "values": v, "mentions": n} for (p, v), n in mentions.items()
        ]
        field_types = {"places": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        return pa.Table.from_pylist(
            rows, pa.schema({**field_types, "mentions": pa.float64()})
        )

    deltas = map_text_batches(compute_deltas, examples, f"{_FEATURES}, mentions double")
    return deltas.groupBy("places", "values").agg(F.sum("mentions").alias("mentions"))


def _minimise_loss(
    examples: _Examples,
    deltas: _Matrix,
    pair_penalty: np.ndarray,
    l1_penalty: np.ndarray,
) -> np.ndarray:
    """Minimise log loss + ``pair_penalty`` * squared logit deltas + ``l1_penalty`` * weights.

    Uses projected gradient descent with Nesterov momentum. Only the intercept may be negative.
    Each phase excludes terms with zero weight and a non-negative gradient from the active set.
    """
    width = len(l1_penalty)
    lower_bounds = np.append(np.zeros(width - 1), -np.inf)

    def gradient(data: _Examples, pairs: _Matrix, w: np.ndarray) -> np.ndarray:
        loss_grad = data.total(
            lambda x, y: x.transposed_times(_sigmoid(x.times(w)) - y, width)
        )
        return (
            loss_grad
            + pairs.transposed_times(2 * pair_penalty * pairs.times(w), width)
            + l1_penalty
        )

    n_clean, n_toxic = 1 + examples.total(lambda _, y: np.bincount(y, minlength=2))
    weights = np.append(np.zeros(width - 1), np.log(n_toxic / n_clean))
    for n_steps in _STEPS_PER_PHASE:
        is_active = (
            (weights != lower_bounds)
            | (l1_penalty == 0)
            | (gradient(examples, deltas, weights) < 0)
        )
        data, pairs = examples.only(is_active), deltas.only(is_active)
        curvature = data.total(lambda x, _: x.curvature(0.25, width))
        step_size = is_active / (
            curvature + pairs.curvature(2 * pair_penalty, width) + 1e-9
        )
        lookahead = weights
        for step in range(n_steps):
            previous = weights
            weights = np.maximum(
                lookahead - step_size * gradient(data, pairs, lookahead), lower_bounds
            )
            lookahead = weights + step / (step + 3) * (weights - previous)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
