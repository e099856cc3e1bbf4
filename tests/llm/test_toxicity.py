"""Toxicity tests. All sentences and labels here are synthetic; the insults are invented words."""

from itertools import product

import pytest
from pyspark.sql.functions import lit

from tapstand.llm import jobs, toxicity
from tapstand.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, sample
from tests.support import table, values


def fit(spark, examples, **options):
    records = [(i, *example) for i, example in enumerate(examples)]
    df = table(spark, "doc_id long, text string, toxic int", *records)
    return fit_toxicity(df, df, **options)


def scores(spark, model, *texts):
    df = table(spark, "id int, text string", *enumerate(texts)).withColumn(
        "toxicity", lit("old")
    )
    return values(score_toxicity(df, model), "toxicity")


def make_biased_examples():
    """Build data with one identity term in most toxic texts and no clean ones, plus one-off insults."""
    insults = ["grobnik", "snarfle", "plonkwit", "dworp"]
    toxic = [
        f"{'deaf' if i % 8 else 'some'} folk are {insults[i % 7 % 4]}"
        for i in range(120)
    ]
    toxic += [f"deaf folk are {generate_text('el', 1, -i)}" for i in range(20)]
    clean = [
        f"{['some', 'young'][i % 2]} folk are {generate_text('el', 1, i)}"
        for i in range(400)
    ]
    texts = [
        f"{generate_text('ka', 6, i)}. {text}." for i, text in enumerate(toxic + clean)
    ]
    return list(zip(texts, [1] * len(toxic) + [0] * len(clean)))


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, make_biased_examples())


def test_counterfactual_pairing_prevents_flagging_neutral_identity_mentions(
    spark, model
):
    texts = ["Deaf folk are here.", "Young folk are here.", "deaf dworp", "young dworp"]
    baseline = scores(spark, fit(spark, make_biased_examples(), fairness=0), *texts)
    paired = scores(spark, model, *texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert paired[0] == pytest.approx(paired[1], abs=0.01) and paired[0] < 0.1
    assert paired[2] == pytest.approx(paired[3], abs=0.01) and paired[3] > 0.9


def test_detects_insults_despite_case_punctuation_and_suffixes(spark, model):
    assert (
        min(scores(spark, model, "GROBNIK!!!", "«snarfle»", "plonkwits", "x,dworp1"))
        > 0.5
    )


def test_edge_case_texts_are_not_toxic_and_null_scores_as_empty(spark, model):
    result = scores(spark, model, *EDGE_CASE_TEXTS)
    assert result[0] == result[1] and 0 < min(result) <= max(result) < 0.1
    assert scores(spark, model) == []


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = f"{generate_text('ka', 1000)} " * 900
    clean_score, toxic_score = scores(
        spark, model, text, f"{text} grobnik snarfle dworp"
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    "examples", [[], [("words", None)], [(None, 0), ("a", 0), ("a", 0)]]
)
def test_scores_are_low_without_toxic_training_examples(spark, examples):
    assert max(scores(spark, fit(spark, examples), "grobnik", None)) < 0.1


def test_fit_respects_max_examples_and_deduplicates_texts(spark, model):
    assert len(fit(spark, make_biased_examples(), max_examples=3).terms) == 0
    model_with_duplicates = fit(
        spark, make_biased_examples() + make_biased_examples()[:1] * 300
    )
    assert model_with_duplicates.weights == pytest.approx(model.weights)


def test_learns_rare_insults_among_thousands_of_more_frequent_terms(spark):
    words = ["".join(letters) for letters in product("bdfgjpvwxz", repeat=4)]
    common = [" ".join(words[i : i + 30]) for i in range(0, 2400, 30)]
    rare = ["grobnik", "snarfle"]
    toxic = common * 12 + rare * 8
    texts = [
        f"{generate_text('ka', 6, i)} {text}"
        for i, text in enumerate(toxic + [""] * 3000)
    ]
    model = fit(spark, [(text, int(i < len(toxic))) for i, text in enumerate(texts)])
    clean_score, *toxic_scores = scores(
        spark, model, generate_text("ka", 6, -1), *rare, *common
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_distributed_training_matches_local_training(spark, monkeypatch):
    # Limit the steps: each is a Spark job, and both code paths must agree after any number of them.
    monkeypatch.setattr(toxicity, "_STEPS_PER_PHASE", (4, 4, 4))
    local_model = fit(spark, make_biased_examples())
    monkeypatch.delattr(toxicity, "_LocalExamples")
    distributed_model = fit(spark, make_biased_examples(), local_counts=100)
    assert distributed_model.terms.tolist() == local_model.terms.tolist() != []
    assert distributed_model.weights == pytest.approx(local_model.weights)


def test_job_detects_held_out_toxic_documents(spark, large_dir):
    result = jobs.document_toxicity(spark, large_dir).toPandas()
    assert len(result) == len(sample(large_dir, "documents"))
    assert (result.predicted == (result.score >= 0.5)).all()
    held_out = result[result.held_out].merge(sample(large_dir, "labels"))
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01
