"""Language identification using one Kneser-Ney character model per language.

Spark counts the character 4-grams of all labelled text. Each text is assigned the language with the
lowest cross-entropy (bits per character), and is rejected if that still exceeds a threshold
calibrated on held-out texts of that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sha2,
    sqrt,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tapstand.functions.columns import column, literal_array
from tapstand.llm.batches import (
    iter_text_chunks,
    map_text_batches,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from tapstand.llm.kneser_ney import (
    ORDER,
    CharacterModels,
    distinct,
    fit_character_models,
    score_ngrams,
)
from tapstand.llm.letters import encode_symbols, symbol_table
from tapstand.llm.tables import with_lookup_columns
from tapstand.operators.joins import join_materialized
from tapstand.operators.selection import compute_once
from tapstand.session import run_concurrently
from tapstand.sources.scratch import scratch_table

UNDETERMINED = "und"
MAX_BROADCAST_NGRAMS = 1_000_000

_CALIBRATION_MODULUS = 10
# Unusual characters affect short texts more, so allow a margin of this value / sqrt(length).
_SHORT_TEXT_MARGIN_BITS = 12.0
# Small held-out sets miss high-entropy outliers, so raise the threshold by this / sqrt(count).
_SMALL_SAMPLE_MARGIN_BITS = 1.5


@dataclass(frozen=True)
class LanguageModels:
    """Character models and per-language rejection thresholds (``limits``), in bits per symbol."""

    characters: CharacterModels
    limits: dict[str, float | None] = field(default_factory=dict)


def fit_language_models(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    false_rejections: float = 0.001,
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> LanguageModels:
    """Fit one model per language on all n-grams of the labelled texts, without truncation.

    A tenth of the texts is first held out to calibrate thresholds with a false rejection rate of at
    most ``false_rejections``. The returned models are fitted on all counts. A margin is added only
    for languages with too few held-out texts to measure that rate, and shrinks with sample size.
    A language with none uses the highest other threshold plus the full margin, or has no threshold
    if no language could be calibrated.

    ``broadcast_grams`` caps the number of n-grams broadcast to executors, at up to 24 bytes each.
    Larger models are applied partly through joins, with the same results.
    """
    examples = df.select(
        column(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
    examples = examples.dropna(subset="lang").withColumn("held_out", is_held_out)
    counts = scratch_table(_count_ngrams(examples))

    def calibrate() -> dict[str, float]:
        calibration_models = fit_character_models(
            counts.selectExpr("lang", "gram", "n - n_held_out AS n"), broadcast_grams
        )
        return _calibrate_thresholds(
            LanguageModels(calibration_models),
            examples.filter("held_out"),
            false_rejections,
        )

    results = run_concurrently(
        df.sparkSession,
        {
            "limits": calibrate,
            "models": lambda: fit_character_models(counts, broadcast_grams),
        },
    )
    models = results["models"]
    thresholds = results["limits"]
    default_threshold = (
        max(thresholds.values()) + _SMALL_SAMPLE_MARGIN_BITS if thresholds else None
    )
    return LanguageModels(
        models,
        {name: thresholds.get(name, default_threshold) for name in models.languages},
    )


def identify_language(
    df: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text. Fully broadcast models need no shuffle.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per symbol over
    ``n_symbols`` letters and word separators; ties are broken by name. ``score``, from 0 to 1, is
    its likelihood normalised over all languages, temperature-scaled because characters are not
    independent. ``rejected`` flags texts that even the best language fits poorly. These columns
    overwrite existing columns of the same name.

    A text that is null or has no letters is ``und``, scores 0 and is rejected. If no language was
    fitted, other texts are also ``und`` but are not rejected. Duplicate texts get the same result.
    """
    # lang_pred and score hold intermediate values until the prediction overwrites them.
    char_models = models.characters
    text_stats = col("lang_pred")
    bits = text_stats.bits
    if char_models.table is not None:
        rare_scores = _score_rare_ngrams(df, char_models, text).toDF("digest", "score")
        df = with_lookup_columns(df, rare_scores, {"digest": _digest(text)})
        bits = coalesce(
            zip_with(bits, "score", lambda common, rare: common + rare), bits
        )
    prediction = _prediction_columns(
        bits, text_stats.n_symbols, text_stats.has_letter, models
    )
    fields = struct(*[value.alias(name) for name, value in prediction.items()])
    return with_struct_fields(
        compute_once(df, "lang_pred", _score_text(char_models, text)),
        fields,
        prediction,
    )


def _score_text(models: CharacterModels, text: str) -> Column:
    """Compute each text's length and per-language ``bits`` using only the broadcast arrays."""
    symbol_lookup = symbol_table()
    arrays = models.arrays
    n_languages = len(models.languages)

    def score_batch(texts: pa.Array) -> pa.Array:
        bits = np.zeros((n_languages, len(texts)))
        n_symbols = np.zeros(len(texts), np.int64)
        for rows, chunks in iter_text_chunks(texts):
            ngrams, chunk_offsets = _extract_ngrams(chunks, symbol_lookup)
            np.add.at(n_symbols, rows, np.diff(chunk_offsets))
            non_empty = np.flatnonzero(np.diff(chunk_offsets))
            unique_ngrams, inverse = distinct(ngrams)
            for lang_bits, ngram_bits in zip(bits, arrays.bits(unique_ngrams)):
                np.add.at(
                    lang_bits,
                    rows[non_empty],
                    np.add.reduceat(ngram_bits.take(inverse), chunk_offsets[non_empty]),
                )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_languages
        per_language = pa.ListArray.from_arrays(offsets, bits.T.ravel())
        columns = [per_language, n_symbols, pc.match_substring_regex(texts, r"\p{L}")]
        return pa.StructArray.from_arrays(columns, ["bits", "n_symbols", "has_letter"])

    return apply_text_udf(
        score_batch, text, "bits array<double>, n_symbols long, has_letter boolean"
    )


def _score_rare_ngrams(df: DataFrame, models: CharacterModels, text: str) -> DataFrame:
    """Sum the bits of n-grams missing from the broadcast arrays, per distinct text digest."""
    symbol_lookup = symbol_table()
    arrays = models.arrays

    def count_rare_ngrams(batch: pa.RecordBatch) -> pa.Table:
        occurrences = []
        for rows, chunks in iter_text_chunks(batch["text"]):
            ngrams, chunk_offsets = _extract_ngrams(chunks, symbol_lookup)
            unique_ngrams, inverse = distinct(ngrams)
            is_rare = ~arrays.locate(unique_ngrams)[1][inverse]
            ngram_rows = np.repeat(rows, np.diff(chunk_offsets))
            occurrences.append(
                pa.table({"row": ngram_rows[is_rare], "gram": ngrams[is_rare]})
            )
        counts = pa.concat_tables(occurrences).group_by(
            ["row", "gram"], use_threads=False
        )
        counts = counts.aggregate([([], "count_all")])
        digests = pc.take(batch["digest"], counts["row"])
        return pa.table(
            {"digest": digests, "gram": counts["gram"], "n": counts["count_all"]}
        )

    texts = df.select(_digest(text).alias("digest"), sanitize_text(text).alias("text"))
    rare_counts = scratch_table(
        map_text_batches(
            count_rare_ngrams, texts, "digest binary, gram long, n long"
        ).distinct()
    )
    ngram_scores = scratch_table(
        score_ngrams(rare_counts, models.table, models.languages)
    )
    totals = [F.sum(col("n") * col("bits")[i]) for i in range(len(models.languages))]
    scored = join_materialized(rare_counts, ngram_scores, ["gram"], salt=col("digest"))
    return scored.groupBy("digest").agg(array(*totals))


def _prediction_columns(
    bits: Column, n_symbols: Column, has_letter: Column, models: LanguageModels
) -> dict[str, Column]:
    languages = models.characters.languages
    length = greatest(n_symbols, lit(1))
    min_bits = when(has_letter, array_min(bits))
    best_index = (array_position(bits, min_bits) - 1).cast("int")
    threshold = get(
        literal_array(map(models.limits.get, languages), "double"), best_index
    )
    exceeds_threshold = (
        min_bits / length - _SHORT_TEXT_MARGIN_BITS / sqrt(length) > threshold
    )

    def add_likelihood(acc: Column, lang_bits: Column) -> Column:
        return acc + 2 ** ((min_bits - lang_bits) / sqrt(length))

    confidence = try_divide(lit(1), aggregate(bits, lit(0.0), add_likelihood))
    return {
        "lang_pred": coalesce(
            get(literal_array(languages), best_index), lit(UNDETERMINED)
        ),
        "score": coalesce(confidence, lit(0.0)),
        "cross_entropy": min_bits / length,
        "n_symbols": n_symbols,
        "rejected": coalesce(exceeds_threshold, ~has_letter),
    }


def _digest(text: str) -> Column:
    return unhex(sha2(sanitize_text(text), 256))


def _extract_ngrams(
    texts: list[str], symbol_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol (left-padded with separators) and text offsets."""
    symbols, offsets = encode_symbols(texts, symbol_lookup)
    history = np.zeros((len(symbols), ORDER), "<u2")
    for lag in range(ORDER):
        history[lag:, lag] = symbols[: max(len(symbols) - lag, 0)]
    for depth in range(ORDER - 1):
        positions = offsets[:-1] + depth
        history[positions[positions < offsets[1:]], depth + 1 :] = 0
    return history.view("<i8").ravel(), offsets


def _count_ngrams(examples: DataFrame) -> DataFrame:
    symbol_lookup = symbol_table()

    def count_batch(texts: pa.Array) -> pa.Table:
        chunk_counts = [
            pc.value_counts(_extract_ngrams(chunks, symbol_lookup)[0])
            for _, chunks in iter_text_chunks(texts)
        ]
        combined = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
        return combined.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )

    def count_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, held_out in set(zip(batch["lang"], batch["held_out"])):
                in_group = (pc.field("lang") == lang) & (
                    pc.field("held_out") == held_out
                )
                counts = count_batch(batch.filter(in_group)["text"])
                group_columns = [
                    pa.repeat(value, len(counts)) for value in (lang, held_out)
                ]
                columns = [*group_columns, counts["values"], counts["counts_sum"]]
                yield from pa.table(
                    columns, ["lang", "held_out", "gram", "n"]
                ).to_batches()

    schema = "lang string, held_out boolean, gram long, n long"
    held_out_count = F.sum(when(col("held_out"), col("n")).otherwise(0)).alias(
        "n_held_out"
    )
    partial_counts = examples.mapInArrow(count_by_group, schema)
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), held_out_count
    )


def _calibrate_thresholds(
    models: LanguageModels, held_out: DataFrame, false_rejections: float
) -> dict[str, float]:
    correct_predictions = identify_language(held_out, models).filter(
        "lang = lang_pred AND NOT rejected"
    )
    adjusted_entropy = col("cross_entropy") - _SHORT_TEXT_MARGIN_BITS / sqrt(
        "n_symbols"
    )
    # Floor the threshold at the median so the short-text margin cannot reject typical long texts.
    threshold = greatest(
        percentile_approx(adjusted_entropy, 1 - false_rejections),
        percentile_approx("cross_entropy", 0.5),
    )
    n_texts = count("*")
    margin = when(
        n_texts * false_rejections < 1, _SMALL_SAMPLE_MARGIN_BITS / sqrt(n_texts)
    ).otherwise(0)
    return dict(correct_predictions.groupBy("lang").agg(threshold + margin).collect())
