"""Fitted fares against a direct solution, and merged quantile sketches against exact ranks."""

import os

import numpy as np

from triplake.operators import quantiles
from triplake.plans import trip_plans


def test_merged_sketches_stay_within_one_percent_of_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = trip_plans.enriched(spark, folder).select("pickup_year", "pickup_month", *quantiles.MEASURES).toPandas()
    found = trip_plans.trip_quantile_profile(spark, folder).collect()
    assert len(found) == 3 * (1 + len(rows.groupby(["pickup_year", "pickup_month"])))
    for r in found:
        month = rows if r.pickup_year is None else rows[(rows.pickup_year == r.pickup_year) & (rows.pickup_month == r.pickup_month)]
        values = month[r.measure].dropna().to_numpy()
        assert r.value_count == len(values)
        for name, share in quantiles.SHARES.items():
            if len(values):
                assert (values < r[name]).sum() <= (share + 0.01) * len(values) + 1 and (values <= r[name]).sum() >= (share - 0.01) * len(values) - 1
