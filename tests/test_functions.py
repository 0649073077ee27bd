"""Test column functions on boundary values."""

from __future__ import annotations

from datetime import datetime, time

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import calendar, draws, forms, grading, routing
from roadpulse.sources.tables import create_small_df
from tests.awkward import route


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        df = create_small_df(spark, [(value,) for value, _ in cases], f"x {data_type}")
        assert [row[0] for row in df.select(column_fn(F.col("x"))).collect()] == [
            expected for _, expected in cases
        ]

    return assert_cases


def test_time_slots(check):
    hours = [0, 5, 6, 8, 9, 11, 12, 15, 18, 20, 21, 23, -1, None]
    check(
        calendar.time_slot,
        "int",
        list(zip(hours, [1, 1, 2, 2, 3, 3, 4, 5, 6, 6, 7, 7, 7, 7])),
    )


def test_weeks_start_on_monday(check):
    check(
        calendar.day_of_week,
        "timestamp_ntz",
        [(datetime(2024, 1, 8), 0), (datetime(2024, 1, 7), 6), (None, None)],
    )
    check(calendar.is_weekend, "int", [(4, 0), (5, 1), (6, 1), (None, 0)])


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(stressed, check):
    check(
        calendar.hour_start,
        "timestamp_ntz",
        [(datetime(2024, 3, 10, 2, 59, 59, 9), datetime(2024, 3, 10, 2))],
    )


def test_cycle_sin_is_exactly_zero_at_half_period(check):
    check(
        lambda hour: calendar.cycle_sin(hour, 24),
        "int",
        [(0, 0.0), (6, 1.0), (12, 0.0), (None, None)],
    )


def test_density_band_and_mae_grade_thresholds(check):
    bands = [
        (-1.0, "Low"),
        (0.5999, "Low"),
        (0.6, "Moderate"),
        (0.7999, "Moderate"),
        (0.8, "High"),
        (None, None),
    ]
    grades = [
        (0.0099, "Excellent"),
        (0.01, "Good"),
        (0.03, "Moderate"),
        (0.05, "Moderate"),
        (0.0501, "Poor"),
    ]
    check(grading.density_band, "double", bands)
    check(grading.mae_grade, "double", [*grades, (None, None)])


def test_classify_ratio_uses_exact_arithmetic(check):
    cases = [
        ([3, 5], "Moderate"),
        ([-4, -5], "High"),
        ([3 * 10**17 - 1, 5 * 10**17], "Low"),
        ([1, 0], None),
    ]
    check(lambda pair: grading.classify_ratio(pair[0], pair[1]), "array<bigint>", cases)


def test_format_report_rounds_half_away_from_zero(check):
    cases = [
        (0.03125, "= 0.0313"),
        (-0.03125, "= -0.0313"),
        (-1e-9, "= 0.0000"),
        (12345678.0, "= 12345678.0000"),
    ]
    check(lambda _: grading.format_report("= {x:4}"), "double", [*cases, (None, None)])


def test_junction_number_parses_only_valid_codes(check):
    invalid_codes = ["J", "j1", " J1", "J1\n", "J-1", "J１", "J" + "9" * 19, None]
    valid_cases = [("J12", 12), ("J001", 1), ("J" + "0" * 30, 0)]
    check(
        forms.junction_number,
        "string",
        valid_cases + [(code, None) for code in invalid_codes],
    )


def test_request_hour_defaults_to_current_time(spark, check):
    cases = [(datetime(2024, 1, 1, 23), 23), (None, 7)]
    check(
        lambda sent_at: forms.request_hour(sent_at, time(7, 45)), "timestamp_ntz", cases
    )
    current_hour = forms.request_hour(F.lit(None).cast("timestamp_ntz"))
    assert spark.range(1).select(current_hour == F.hour(F.localtimestamp())).first()[0]


def test_route_duration_parses_only_valid_responses(check):
    # Synthetic responses, most of them intentionally malformed.
    malformed = [
        route("7"),
        route(None),
        route(True),
        route(7)[:-1],
        route(7) + "x",
        route(7) + ",1]",
        "",
        None,
    ]
    valid_cases = [(route(0), 0.0), (route(1.5e3), 1500.0)]
    malformed += [
        route(7) + ',"is_whole":true}',
        route(7) + "]",
        f"{route(7)},{{}}",
        route(7).replace('"', "'"),
    ]
    malformed += [route([7]), route({"duration": 7}), f"[{route(7)}]"]
    malformed += [route(7)[:-1] + ',"x":NaN}', route(7)[:-1] + ',"x":"\n"}']
    valid_cases += [
        (
            '{"metadata":{"q":1,"q":2},"features":[{"properties":{"segments":[{"duration":42.5}]}}]}',
            42.5,
        ),
        (
            '{"features":[{"id":1,"id":2,"properties":{"segments":[{"duration":-1E-2},3]}},"x"]} \n',
            -0.01,
        ),
    ]
    check(
        routing.route_duration,
        "string",
        valid_cases + [(text, None) for text in malformed],
    )


def test_categories_are_uniform_and_independent_of_other_draws(spark):
    grouped = spark.range(30_000).groupBy(
        draws.assign_category(["id"], ["a", "b", "c"], "weather"),
        draws.hash_uniform(["id"], "split") < 0.5,
    )
    assert [row["count"] for row in grouped.count().collect()] == pytest.approx(
        [5_000] * 6, rel=0.05
    )
