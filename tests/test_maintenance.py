"""Tests for maintenance jobs using synthetic water points and hand-calculated results."""

import pytest

from tapstand.plans import maintenance, outcomes
from tapstand.schema import FAILED, FUNCTIONAL, NEEDS_REPAIR
from tests.sample_tables import form, label, make_visit, write_tables
from tests.support import rows, values

KM_PER_DEGREE = 111.195


def store(data_dir, points, **tables):
    forms = [form(i, **fields) for i, (_, fields) in enumerate(points)]
    labels = [label(i, status) for i, (status, _) in enumerate(points)]
    return write_tables(
        data_dir, {"train_values": forms, "train_labels": labels, **tables}
    )


def test_repair_priority_ignores_misplaced_points_and_dry_pumps(spark, tmp_path):
    def make_fields(latitude, population=100, quantity="enough"):
        return dict(
            longitude=35.0, latitude=latitude, population=population, quantity=quantity
        )

    points = [
        (FUNCTIONAL, make_fields(-2.00)),
        (NEEDS_REPAIR, make_fields(-2.01, quantity=None)),
        (FUNCTIONAL, make_fields(-2.10, quantity="dry")),
        (FAILED, make_fields(-2.11)),
        (FAILED, make_fields(-1.99, population=5000)),
        (FAILED, make_fields(2.05)),
        (FUNCTIONAL, make_fields(-2.52)),
        (FAILED, make_fields(-2.41, population=10)),
        (FAILED, make_fields(-2.02, population=0)),
        (FAILED, make_fields(2.01) | {"ward": None}),
    ]
    ranked = maintenance.repair_priority(spark, store(tmp_path, points))
    expected = [
        (3, False, 2),
        (4, False, 1),
        (5, True, None),
        (7, False, 3),
        (9, True, None),
    ]
    assert rows(ranked.select("id", "is_misplaced", "place")) == expected
    expected_km = [
        0.10 * KM_PER_DEGREE,
        0.01 * KM_PER_DEGREE,
        None,
        0.40 * KM_PER_DEGREE,
        None,
    ]
    assert values(ranked, "distance_km") == pytest.approx(expected_km, abs=0.001)


def test_status_transitions_order_by_visit_time_and_skip_invalid_visits(
    spark, tmp_path
):
    def make_resurvey(visit_id, hour, point_id, status, management="board"):
        return make_visit(visit_id, hour, point_id, status, management=management)

    visits = [
        make_resurvey(1, 30, 0, FUNCTIONAL),
        make_resurvey(2, 10, 0, "Non Functional"),
        make_resurvey(2, 10, 0, "Non Functional"),
        make_resurvey(3, 20, 0, "not visited"),
        make_resurvey(4, 10, 1, FUNCTIONAL),
        make_resurvey(5, 10, 1, FAILED, management=None),
        make_resurvey(6, 10, 9, FAILED),
    ]
    data_dir = store(tmp_path, [(FUNCTIONAL, {}), (FUNCTIONAL, {})], resurveys=visits)
    assert rows(maintenance.status_transitions(spark, data_dir)) == [
        ("board", FUNCTIONAL, FUNCTIONAL, 1, 0.5),
        ("board", FUNCTIONAL, FAILED, 1, 0.5),
        ("board", FAILED, FUNCTIONAL, 1, 1),
        ("unknown", FUNCTIONAL, FAILED, 1, 1),
    ]


def test_failure_age_curve_pools_ages_with_decreasing_rates(spark, tmp_path):
    failures = {
        2020: [0, 0],
        2019: [1, 0],
        2018: [1, 1],
        2017: [0, 0, 0, 0],
        2010: [1],
        0: [0],
    }
    points = [
        (
            [FUNCTIONAL, FAILED][failed],
            {"construction_year": year, "date_recorded": "2021-01-01"},
        )
        for year, failure_flags in failures.items()
        for failed in failure_flags
    ]
    curve = outcomes.failure_age_curve(spark, store(tmp_path, points))
    assert values(curve, "failure_rate", "pump_age") == [0, 0.5, 1, 0, 1]
    assert values(curve, "fitted_rate", "pump_age") == [0, 3 / 8, 3 / 8, 3 / 8, 1]
