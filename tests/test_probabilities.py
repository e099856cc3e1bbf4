import random
from itertools import product

import numpy as np
import pytest

from tapstand.operators.probabilities import calibration_table, ranking_scores
from tapstand.operators.weights import aggregate_weights
from tests.support import assert_same_rows, rows, table

COLUMNS = {"yes": "p yes", "no": "p no"}


@pytest.fixture
def answers():
    """Return true labels with predicted probabilities that include 0, 1 and many ties."""
    rng = random.Random(4)
    probs = [rng.randrange(41) / 40 for _ in range(300)]
    return [("yes" if rng.random() < p**2 else "no", p, 1 - p) for p in probs]


def predictions(spark, records):
    return table(spark, "truth string, `p yes` double, `p no` double", *records)


def brute_force_metrics(label, is_positive, probs):
    positives = probs[is_positive]
    negatives = probs[~is_positive]
    roc_auc = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)]
    )
    average_precision = np.mean([is_positive[probs >= pos].mean() for pos in positives])
    candidates = []
    for threshold in set(probs):
        selected = is_positive[probs >= threshold]
        f1 = 2 * selected.sum() / (len(selected) + len(positives))
        candidates.append(
            (f1, threshold, selected.mean(), selected.sum() / len(positives))
        )
    return label, len(positives), roc_auc, average_precision, *max(candidates)


def test_ranking_scores_match_brute_force(spark, answers, any_size):
    y_true, *probs = map(np.array, zip(*answers))
    expected = [
        brute_force_metrics(label, y_true == label, p)
        for label, p in zip(COLUMNS, probs)
    ]
    df = predictions(spark, [*answers, (None, 0.5, 0.5), ("yes", None, None)])
    assert_same_rows(ranking_scores(df, "truth", COLUMNS).collect(), expected)
    assert_same_rows(
        ranking_scores(aggregate_weights(df, *df.columns), "truth", COLUMNS).collect(),
        expected,
    )


def test_roc_auc_is_null_for_single_class(spark):
    scores = ranking_scores(predictions(spark, [("yes", 0.9, 0.1)]), "truth", COLUMNS)
    assert rows(scores.select("label", "roc_auc", "f1")) == [
        ("no", None, 0),
        ("yes", None, 1),
    ]


def test_calibration_table_compares_predicted_probabilities_with_observed_rates(spark):
    df = predictions(spark, [("yes", 1.0, 0.0), ("no", 0.5, 0.5), ("no", 0.25, 0.75)])
    assert rows(calibration_table(df, "truth", {"yes": "p yes"}, bins=2)) == [
        ("yes", 0, 1, 0.25, 0),
        ("yes", 1, 2, 0.75, 0.5),
    ]
