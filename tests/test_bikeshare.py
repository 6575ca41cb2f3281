"""Bike-share reports against their reference SQL and hand-made edge rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from dimlake.plans import bikeshare as B
from dimlake.schemas import TRIP
from tests.conftest import assert_matches_sql, rows_of

REPORTS = [
    ("lifetime_rides", B.lifetime_rides_report, B.LIFETIME_RIDES_SQL),
    ("city_station_counts", B.city_station_counts_report, B.CITY_STATION_COUNTS_SQL),
    ("younger_riders", B.younger_riders_report, B.YOUNGER_RIDERS_SQL),
    ("older_riders", B.older_riders_report, B.OLDER_RIDERS_SQL),
    ("youngest_rider", B.youngest_rider_report, B.YOUNGEST_RIDER_SQL),
    ("oldest_rider", B.oldest_rider_report, B.OLDEST_RIDER_SQL),
    ("station_traffic", B.station_traffic_report, B.STATION_TRAFFIC_SQL),
    ("trip_duration_by_bike", B.trip_duration_by_bike_report, B.TRIP_DURATION_BY_BIKE_SQL),
    ("check_trip_constraints", B.check_trip_constraints_report, B.CHECK_TRIP_CONSTRAINTS_SQL),
    ("check_station_constraints", B.check_station_constraints_report, B.CHECK_STATION_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("name,report,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf, name, report, sql):
    assert_matches_sql(report(spark, sf), sf, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_on_other_tables(spark, scale):
    from tests.conftest import data_dir

    root = data_dir(scale)
    for _, report, sql in REPORTS:
        assert_matches_sql(report(spark, root), root, sql)


def _trip(trip_id, from_id, from_name, to_id, birthyear=None, duration="60.00", bike=1):
    """A made-up trip for the test."""
    t = datetime(2018, 1, 1, 8, 0, 0)
    return (trip_id, t, t, bike, Decimal(duration), from_id, from_name, to_id, f"S{to_id}",
            "Subscriber", None, birthyear)


def test_station_traffic_renamed_and_one_sided(spark):
    trips = spark.createDataFrame(
        [
            _trip(1, 1, "A", 2),
            _trip(2, 2, "B", 1),
            _trip(3, 1, "A (old)", 2),
            _trip(4, 3, "DepartOnly", 1),  # station 3 never receives a trip
            _trip(5, 1, "A", 4),  # station 4 only receives
        ],
        TRIP,
    )
    got = sorted(rows_of(B.station_traffic(trips)))
    assert got == [(1, "A", 3, 2), (1, "A (old)", 3, 2), (2, "B", 1, 2)]


def test_rider_cohorts_and_empty_extremes(spark):
    years = [None, 0, 1945, 1946, 2000, 2001]
    trips = spark.createDataFrame([_trip(i, 1, "A", 2, birthyear=y) for i, y in enumerate(years)], TRIP)
    assert [r[0] for r in rows_of(B.older_riders(trips).select("birthyear"))] == [1945]
    assert [r[0] for r in rows_of(B.younger_riders(trips).select("birthyear"))] == [2001]
    assert rows_of(B.youngest_rider(trips)) == [(2001,)]
    assert rows_of(B.youngest_rider(trips, after=2010)) == []
    assert rows_of(B.oldest_rider(trips, through=1900)) == []


def test_truncated_average(spark):
    trips = spark.createDataFrame(
        [_trip(1, 1, "A", 2, duration="1.00"), _trip(2, 1, "A", 2, duration="2.00"),
         _trip(3, 1, "A", 2, duration="2.00")],
        TRIP,
    )
    full = B.trip_duration_by_bike(trips).first()
    assert full["average_tripduration"] == Decimal("1.666667")
    cut = B.trip_duration_by_bike(trips, truncate_scale=2).first()
    assert cut["average_tripduration"] == Decimal("1.66")
    assert cut["min_tripduration"] <= cut["average_tripduration"] <= cut["max_tripduration"]
