import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapstand.operators import distributions
from tapstand.operators.quantiles import quantiles, summarize
from tapstand.operators.weights import WEIGHT
from tapstand.session import temporary_settings
from tapstand.sources.scratch import BROADCAST_BYTES_KEY
from tests.support import LARGE_DATA_CONF, rows, table, values

QUANTILES = {"least": 0, "tenth": 0.1, "half": 0.5, "nearly_all": 0.999, "most": 1}


def numbers(spark, data):
    return table(spark, "id int, x double", *enumerate(data))


def test_quantiles_of_skewed_groups_match_numpy(spark, any_size):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.normal(1e9, 1, 2000),
        "mostly zero": np.concatenate([np.zeros(2000), rng.exponential(50, 900)]),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
        "constant": np.full(7, 0.1),
    }
    data = [
        (name, x)
        for name, xs in groups.items()
        for x in [*xs, None, math.nan, math.inf]
    ]
    df = table(spark, "name string, x double", *data, ("nothing finite", None))
    actual = {
        row.name: row for row in quantiles(df, "x", ["name"], QUANTILES).collect()
    }
    stddevs = {row.name: row.std for row in summarize(df, "x", ["name"]).collect()}
    assert actual.keys() == groups.keys() and stddevs["constant"] == 0
    for name, xs in groups.items():
        expected = np.quantile(xs, list(QUANTILES.values()))
        assert [actual[name][quantile] for quantile in QUANTILES] == pytest.approx(
            expected, rel=1e-13
        )
        assert (actual[name].n, stddevs[name]) == (
            len(xs),
            pytest.approx(xs.std(ddof=1)),
        )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(-5, 5), st.integers(1, 40)), min_size=1, max_size=12)
)
def test_rank_search_quantiles_respect_weights(spark, weighted_values):
    df = table(spark, f"x long, {WEIGHT} long", *weighted_values)
    with temporary_settings(spark, LARGE_DATA_CONF):
        actual = quantiles(df, "x", [], QUANTILES).first()
    expected = np.quantile(np.repeat(*zip(*weighted_values)), list(QUANTILES.values()))
    assert [actual[quantile] for quantile in QUANTILES] == pytest.approx(expected)


@pytest.mark.parametrize("limit", [0, 20_000])
def test_rank_search_handles_extreme_and_adjacent_doubles(spark, limit):
    min_positive = math.ulp(0)
    max_float = sys.float_info.max
    adjacent_doubles = [1 + step * math.ulp(1) for step in range(196)]
    data = sorted([-max_float, 0.0, min_positive, *adjacent_doubles, 1e150, max_float])
    ranks = [0, 1, 2, 100, 199, 200]
    probabilities = {f"rank_{rank}": rank / 200 for rank in ranks}
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: str(limit)}):
        actual = quantiles(numbers(spark, data), "x", [], probabilities).first()
    assert [actual[name] for name in probabilities] == [data[rank] for rank in ranks]


@pytest.mark.parametrize("data", [[0, 1, 2, 2.5, 7.9, 8], [3, 3]])
def test_histogram_matches_numpy(spark, data):
    histogram_df = distributions.histogram(
        numbers(spark, [*data, None, math.nan, -math.inf]), ["x"], 4
    )
    counts, edges = np.histogram(data, 4)
    assert rows(histogram_df) == [
        ("x", i, edges[i], edges[i + 1], counts[i]) for i in range(4)
    ]


def test_histogram_groups_share_bin_edges(pumps):
    histogram_df = distributions.histogram_by(pumps, "population", "permit", bins=2)
    assert rows(histogram_df) == [
        (False, 0, 0, 5000.5, 1),
        (False, 1, 5000.5, 10001, 1),
        (True, 0, 0, 5000.5, 3),
        (True, 1, 5000.5, 10001, 0),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = numbers(spark, [-1.5, 2, 3, 4, 7])
    assert rows(distributions.box_stats(df, ["x"])) == [("x", 5, 2, 3, 4, 2, 7, 1)]
    assert rows(distributions.outlier_rows(df, "id", ["x"])) == [(0, "x", -1.5, -1, 7)]


def test_whisker_never_ends_inside_iqr(spark):
    (stats,) = distributions.box_stats(numbers(spark, [0, 0, 0, 100]), ["x"]).collect()
    assert (stats.q3, stats.whisker_high, stats.n_outliers) == (25, 25, 1)


def test_outliers_are_detected_per_group(spark, any_size):
    data = [("low", x) for x in (1, 1, 1, 1, 9)] + [
        ("high", x) for x in (9, 9, 9, 9, 1)
    ]
    df = table(
        spark, "id int, kind string, x long", *[(i, *row) for i, row in enumerate(data)]
    )
    assert values(distributions.outlier_rows(df, "id", ["x"], by=["kind"]), "id") == [
        4,
        9,
    ]
