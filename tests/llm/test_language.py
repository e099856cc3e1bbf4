import math
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from tapstand.llm import jobs
from tapstand.llm.kneser_ney import ORDER, score_ngrams
from tapstand.llm.language import fit_language_models, identify_language
from tapstand.llm.tables import read_corpus
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, sample
from tests.support import executed_plan, table

TRAINING = [
    (lang, generate_text(lang, 40, seed)) for lang in ("el", "ka") for seed in range(80)
]


def labelled(spark, examples):
    return table(spark, "lang string, text string", *examples)


def identify(spark, models, *texts):
    df = table(spark, "id int, text string", *enumerate(texts))
    return (
        identify_language(df.withColumn("score", lit("old")), models)
        .orderBy("id")
        .collect()
    )


def reference_ngrams(text):
    padded = " " * (ORDER - 1) + "".join(
        f"{w} " for w in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[stop - ORDER : stop] for stop in range(ORDER, len(padded) + 1)]


def reference_cross_entropy(training_texts, text):
    counts = {
        ORDER: Counter(gram for doc in training_texts for gram in reference_ngrams(doc))
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram):
        if not gram:
            return 2**-16
        order_counts = counts[len(gram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        discounted = max(order_counts[gram] - discount, 0)
        return (
            discounted + discount * len(context_counts) * probability(gram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(probability(gram)) for gram in reference_ngrams(text)])


@pytest.fixture(scope="module")
def models(spark):
    ignored = [(None, generate_text("ou", 500)), ("ka", None), ("digits", "123")]
    return fit_language_models(labelled(spark, TRAINING + ignored))


def test_cross_entropy_matches_interpolated_kneser_ney(spark, models):
    texts = [
        generate_text("ka", 20, -1),
        "Kaki, 12 TOMI!  zzq",
        "sch",
        "Einich é unger",
    ]
    for row in identify(spark, models, *texts):
        expected = {
            name: reference_cross_entropy(
                [text for lang, text in TRAINING if lang == name], row.text
            )
            for name in ("el", "ka")
        }
        assert row.lang_pred == min(expected, key=expected.get)
        assert row.cross_entropy == pytest.approx(min(expected.values()), rel=1e-5)


def all_ngrams_with_prefix(context):
    return (int.from_bytes(context.encode("utf-16-be")) << 16) + np.arange(2**16)


@pytest.fixture(scope="module")
def stored_models(spark):
    return fit_language_models(labelled(spark, TRAINING), broadcast_grams=60)


@pytest.mark.parametrize("context", ["kak", "sch", "zzz"])
def test_conditional_probabilities_sum_to_one(spark, models, stored_models, context):
    grams = all_ngrams_with_prefix(context)
    char_model = stored_models.characters
    array_scores = np.array(list(models.characters.arrays.bits(grams)))
    assert np.exp2(-array_scores).sum(axis=1) == pytest.approx([1, 1], abs=1e-5)

    grams_df = spark.range(int(grams[0]), int(grams[-1]) + 1).toDF("gram")
    join_scores = (
        score_ngrams(grams_df, char_model.table, char_model.languages)
        .toArrow()
        .sort_by("gram")
    )
    assert np.allclose(join_scores["bits"].to_pylist(), array_scores.T, rtol=1e-5)


def test_models_too_large_to_broadcast_give_same_predictions(
    spark, models, stored_models, any_size
):
    texts = [
        generate_text(lang, n, -n)
        for lang in ("el", "ka", "ou")
        for n in (1, 30, 30, 3000)
    ]
    texts += [*EDGE_CASE_TEXTS, "한국어 𐌰𐌱𐌲𐌳𐌴", f"{generate_text('el', 1000)} " * 200]
    assert stored_models.characters.arrays.prices.values.size <= 60
    assert stored_models.limits == pytest.approx(models.limits, rel=1e-5)
    for actual, expected in zip(
        *(identify(spark, m, *texts) for m in (stored_models, models))
    ):
        assert list(actual) == [
            pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
            for value in expected
        ]
    assert identify(spark, stored_models) == []


def test_rejects_unknown_languages_and_accepts_known_ones(spark, models):
    known = [
        generate_text(lang, n, -n) for lang in ("el", "ka") for n in (1, 3, 30, 3000)
    ]
    unknown = [generate_text("ou", 30), "日本語の文章です " * 9]
    result = identify(spark, models, *known, *unknown)
    assert [row.rejected for row in result] == [False] * 8 + [True] * 2
    assert [row.lang_pred for row in result[:8]] == ["el"] * 4 + ["ka"] * 4


@pytest.mark.parametrize("unlabelled", ["de", "en", "es", "fr"])
def test_rejects_language_missing_from_training_labels(spark, large_dir, unlabelled):
    documents = read_corpus(spark, large_dir, "documents", spread=True)
    documents = documents.withColumn("label", nullif("lang", lit(unlabelled)))
    result = identify_language(documents, fit_language_models(documents, lang="label"))
    result = result.select("lang", "n_symbols", "rejected").toPandas()
    unknown = result[result.lang == unlabelled]
    known = result[result.lang != unlabelled]
    assert unknown.rejected.mean() > 0.96 and known.rejected.mean() < 0.002
    assert unknown[unknown.n_symbols >= 500].rejected.mean() > 0.99


def test_false_rejection_rate_is_calibrated_given_enough_held_out_texts(spark):
    def make_noisy_example(seed):
        """Generate a synthetic example; every third one ends in up to 300 random letters."""
        letters = random.Random(seed).choices(
            ascii_lowercase, k=seed % 300 * (seed % 3 == 0)
        )
        return "ka", f"{generate_text('ka', 300, seed)} {''.join(letters)}"

    train_df, test_df = (
        labelled(spark, map(make_noisy_example, range(i, i + 3000))) for i in (0, 3000)
    )
    result = identify_language(
        test_df, fit_language_models(train_df, false_rejections=0.05)
    )
    assert result.filter("rejected").count() / 3000 == pytest.approx(0.05, abs=0.03)


def test_texts_without_letters_are_undetermined(spark, models):
    result = identify(spark, models, None, "", " \n", "12 + 3!", "́")
    assert {(row.lang_pred, row.score, row.rejected) for row in result} == {
        ("und", 0, True)
    }


def test_long_text_is_scored_without_truncation(spark, models):
    text = f"{generate_text('el', 1000)} " * 100 + f"{generate_text('ka', 1000)} " * 900
    (row,) = identify(spark, models, text)
    assert (row.lang_pred, row.n_symbols) == ("ka", len(text))


def test_distinguishes_high_code_point_scripts_and_breaks_ties_alphabetically(spark):
    examples = [
        ("ko", "한국어 문장 입니다"),
        ("got", "𐌰𐌱𐌲 𐌳𐌴"),
        ("b", "same"),
        ("a", "same"),
    ]
    result = identify(
        spark, fit_language_models(labelled(spark, examples)), "문장", "𐌳𐌴", "same"
    )
    assert [row.lang_pred for row in result] == ["ko", "got", "a"]
    assert result[0].cross_entropy < 4 and result[2].score == pytest.approx(0.5)


def test_empty_training_set_predicts_undetermined_without_rejecting(spark):
    (row,) = identify(spark, fit_language_models(labelled(spark, [])), "words")
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)


def test_scoring_handles_empty_input_avoids_shuffle_and_runs_udf_once_under_filter(
    spark, models
):
    assert identify(spark, models) == []
    result = identify_language(spark.range(3).selectExpr("string(id) AS text"), models)
    plan = executed_plan(result.filter("NOT rejected"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    documents = sample(medium_dir, "documents")
    result = jobs.document_languages(spark, medium_dir).toPandas().merge(documents)
    held_out = result[result.held_out]
    assert len(result) == len(documents) and 0.3 < result.held_out.mean() < 0.37
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.01
    assert result.score.between(0, 1).all()
