import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, timestamp_seconds, xxhash64

from tapstand import functions as fn
from tapstand.session import temporary_settings
from tests.support import table, values


def evaluate_expression(df, expression):
    return values(df.withColumn("result", expression), "result")


def apply_function(spark, function, data_type, inputs):
    return evaluate_expression(
        table(spark, f"id int, x {data_type}", *enumerate(inputs)), function("x")
    )


def test_cut_includes_upper_edges_only(pumps):
    edges = [0, 100, 500, 2000, 10000]
    labels = ["tiny", "low", "mid", "high"]
    expected = [None, "tiny", "low", "low", "mid", "high", None, None]
    assert evaluate_expression(pumps, fn.cut("population", edges, labels)) == expected
    assert evaluate_expression(pumps, fn.cut("population", edges)) == [
        None,
        1,
        2,
        2,
        3,
        4,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "edges, labels", [([1], None), ([2, 1], None), ([0, 1, 2], ["one"])]
)
def test_cut_rejects_invalid_bins(spark, edges, labels):
    with pytest.raises(ValueError):
        fn.cut("x", edges, labels)


def test_age_at_year_age_at_event_and_valid_age(pumps):
    recorded_date = fn.parse_date("date_recorded", "coerce")
    year_col = "construction_year"
    assert evaluate_expression(pumps, fn.age_at_year(year_col)) == [
        2026,
        26,
        12,
        114,
        115,
        14,
        36,
        None,
    ]
    assert evaluate_expression(pumps, fn.age_at_event(recorded_date, year_col)) == [
        None,
        13,
        -1,
        100,
        101,
        0,
        None,
        None,
    ]
    assert evaluate_expression(pumps, fn.valid_age(recorded_date, year_col)) == [
        None,
        13,
        None,
        100,
        None,
        0,
        None,
        None,
    ]


def test_age_at_year_returns_null_on_overflow(spark):
    assert apply_function(spark, fn.age_at_year, "long", [-(2**63)]) == [None]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2021-3-4",
        "2021-03-04\n",
        "2021-03-04T00",
        "0000-01-01",
    ]
    dates = apply_function(spark, lambda x: fn.parse_date(x, "coerce"), "string", texts)
    assert dates == [date(2020, 2, 29), None, None, None, None, None]


def test_strict_date_parsing_reports_invalid_value_but_allows_null(spark):
    dates = apply_function(spark, fn.parse_date, "string", ["2011-03-14", None])
    assert dates == [date(2011, 3, 14), None]
    with pytest.raises(PySparkException, match="date: soon"):
        apply_function(spark, fn.parse_date, "string", ["soon"])


def test_utc_day_ignores_session_time_zone(spark):
    seconds = [-1, 0, 86399, 86400]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        dates = apply_function(
            spark, lambda x: fn.utc_day(timestamp_seconds(x)), "long", seconds
        )
    assert [utc_date.day for utc_date in dates] == [31, 1, 1, 2]


def test_flag_is_zero_for_null(pumps):
    assert evaluate_expression(pumps, fn.flag("status", "non functional")) == [
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        0,
    ]


def test_percent_rounds_ties_like_numpy(spark):
    numerators = list(range(4001))
    actual = apply_function(
        spark, lambda x: fn.percent(x, lit(4000), decimals=2), "long", numerators
    )
    assert actual == list(np.round(np.array(numerators) / 4000 * 100, 2))


def test_percent_is_null_for_zero_denominator(spark):
    assert apply_function(spark, lambda x: fn.percent(x, x), "long", [0]) == [None]


def test_finite_and_log_scale(spark):
    numbers = [0.0, math.e - 1, -1.0, math.nan, -math.inf, None]
    assert apply_function(spark, fn.finite, "double", numbers) == [
        *numbers[:3],
        None,
        None,
        None,
    ]
    assert apply_function(spark, fn.log_scale, "double", numbers[:3]) == [
        0,
        pytest.approx(1),
        None,
    ]


def test_floor_divide_is_exact_for_64_bit_integers(spark):
    numbers = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    actual = apply_function(spark, lambda x: fn.floor_divide(x, 1000), "long", numbers)
    assert actual == [number // 1000 for number in numbers]


def test_to_numeric_trims_spaces_and_returns_null_for_invalid_input(spark):
    valid_cases = {" 12 ": 12, "1998.0": 1998, "-.5e1": -5, "+3.": 3, "0": 0}
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,200",
        "50 m",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        None,
    ]
    actual = apply_function(
        spark, fn.to_numeric, "string", [*valid_cases, *invalid_inputs]
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_value_kind_infers_type_from_string(spark):
    expected = {
        None: "missing",
        "tRUE": "boolean",
        "+7": "integer",
        str(2**63): "float",
        "1e3": "float",
        "yes": "string",
        " 7": "string",
    }
    assert apply_function(spark, fn.value_kind, "string", list(expected)) == list(
        expected.values()
    )


def test_plain_name_lowercases_ascii_letters_only(spark):
    assert apply_function(spark, fn.plain_name, "string", [" ÅB c\t "]) == ["Åb c\t"]
    assert apply_function(spark, fn.lowercase, "string", [" ÅB "]) == [" åb "]


def test_look_up_each_handles_special_characters_in_keys_and_column_names(spark):
    texts = ["", 'a"b\\', "${x}", "\x00", "井戸", *map(str, range(50))]
    codes = {text: code for code, text in enumerate(texts)}
    df = table(spark, "id int, `a.b c` string", *enumerate([*texts, "unseen", None]))
    actual = evaluate_expression(
        df, fn.look_up_each({"a.b c": codes, "id": {"1": -5}}, "int")
    )
    assert [text_code for text_code, _ in actual] == [*codes.values(), None, None]
    assert [id_code for _, id_code in actual[:3]] == [None, -5, None]


def test_wilson_interval_matches_published_values(spark):
    counts_df = table(
        spark, "id int, k long, n long", (1, 81, 263), (2, 0, 20), (3, 29, 29)
    )
    actual = evaluate_expression(counts_df, fn.wilson_interval("k", "n"))
    assert np.round(actual, 4).tolist() == [[0.2553, 0.3662], [0, 0.1611], [0.883, 1]]
    assert (actual[1].ci_low, actual[2].ci_high) == (0, 1)


def test_bootstrap_interval_approximates_binomial_percentiles(spark):
    cases = [(0, 5), (5, 5), (1, 2), (30, 100), (400, 1000)]
    counts_df = table(
        spark, "id int, k long, n long", *[(i, *case) for i, case in enumerate(cases)]
    )
    interval = fn.bootstrap_interval("k", "n", xxhash64("id"))
    actual = evaluate_expression(counts_df, interval)
    for (k, n), bounds in zip(cases, actual):
        rate = k / n
        pmf = [math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(n + 1)]
        exact_bounds = np.searchsorted(np.cumsum(pmf), [0.025, 0.975]) / n
        tolerance = 0.5 * math.sqrt(rate * (1 - rate) / n) + 1 / n if 0 < k < n else 0
        assert np.abs(exact_bounds - bounds).max() <= tolerance
    assert evaluate_expression(counts_df.repartition(3), interval) == actual
