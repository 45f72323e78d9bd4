"""Quality profiles and business answers of eight made-up trips, worked out by hand."""

import datetime as dt

import pytest

from triplake.operators import cleaning, marts, quality, reports


@pytest.fixture(scope="module")
def raw(spark):
    def at(text):
        return dt.datetime.fromisoformat(f"2023-{text}")

    rows = [
        (1, at("05-03 08:00"), at("05-03 08:10"), 1.0, 10.0),
        (2, at("05-03 08:30"), at("05-03 09:00"), 2.0, 990.0),
        (1, at("04-30 23:50"), at("05-01 00:11"), 2.0, 6.5),
        # dropped: missing values, too many passengers, a refund, a trip that ends before it starts
        (1, at("05-03 08:00"), at("05-03 08:10"), None, 10.0),
        (None, at("05-03 08:00"), at("05-03 08:10"), 1.0, None),
        (1, at("05-03 08:00"), at("05-03 08:10"), 9.0, 10.0),
        (1, at("05-03 08:00"), at("05-03 08:10"), 1.0, -5.0),
        (1, at("05-03 08:10"), at("05-03 08:00"), 1.0, 10.0),
    ]
    return spark.createDataFrame(rows, "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                       "passenger_count double, total_amount double")


def test_quality_profiles(raw):
    clean = cleaning.clean_trips(raw)
    assert tuple(quality.cleaning_stats(raw).first()) == (8, 3, 5, 62.5)
    assert {r.column_name: (r.null_count, r.null_percentage) for r in quality.null_profile(raw).collect()} == {
        "VendorID": (1, 12.5), "tpep_pickup_datetime": (0, 0.0), "tpep_dropoff_datetime": (0, 0.0), "passenger_count": (1, 12.5), "total_amount": (1, 12.5)}
    assert tuple(quality.numeric_profile(clean).first()) == pytest.approx((5 / 3, 1, 2, 335.5, 6.5, 990, 61 / 3, 10, 30))
    assert tuple(quality.pickup_range(clean).first()) == (dt.datetime(2023, 4, 30, 23, 50), dt.datetime(2023, 5, 3, 8, 30))


def test_business_answers(raw):
    cube = marts.trip_cube(cleaning.enrich_trips(cleaning.clean_trips(raw)))
    assert [tuple(r) for r in reports.answer_monthly_fare(marts.monthly_mart(cube)).collect()] == [(2023, 4, 6.5), (2023, 5, 500.0)]
    assert [tuple(r) for r in reports.answer_hourly_passengers(marts.hourly_mart(cube)).collect()] == [(8, 1.5)]
    assert tuple(reports.report_overall_metrics(marts.kpi_mart(cube)).first()) == (3, "$1,006.50", "$335.50", "1.67", "20.3 minutes")
