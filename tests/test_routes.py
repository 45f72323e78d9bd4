import datetime as dt

from oracle import assert_matches
from triplake.operators import reports
from triplake.plans import trip_plans


def test_routes_equal_their_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        assert_matches(trip_plans.popular_routes(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", reports.POPULAR_ROUTES_SQL)


def test_equal_routes_share_a_rank_and_unlisted_zones_stay(spark):
    # made-up trips and zones for the test
    t = dt.datetime(2023, 1, 1, 8)
    trips = spark.createDataFrame([(1, 2, 10.0, 5.0, t)] * 2 + [(2, 1, 4.0, 3.0, t)] * 2 + [(9, 9, 1.0, 1.0, t)],
                                  "PULocationID long, DOLocationID long, total_amount double, trip_duration_minutes double, at timestamp_ntz")
    zones = spark.createDataFrame([(1, "Bronx", "North"), (2, None, "North")], "LocationID long, Borough string, Zone string")
    rows = {(r.PULocationID, r.DOLocationID): (r.pickup_zone, r.dropoff_borough, r.total_trips, r.avg_total_amount, r.popularity_rank)
            for r in reports.popular_routes(trips, zones).collect()}
    assert rows == {(1, 2): ("North", None, 2, 10.0, 1), (2, 1): ("North", "Bronx", 2, 4.0, 1), (9, 9): (None, None, 1, 1.0, 3)}
