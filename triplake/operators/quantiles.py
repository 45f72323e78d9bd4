"""Quantile profile of trip measures from mergeable sketches.

Each month keeps one sketch (about 16 KB) per measure. Sketches of different
trips can be merged, so a new month joins the overall profile without a
second look at older trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["trip_distance", "total_amount", "trip_duration_minutes"]
SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SIZE = 800  # keeps ranks within about 0.4%


def quantile_sketches(enriched: DataFrame) -> DataFrame:
    """``pickup_year``, ``pickup_month``, ``measure`` and the ``sketch`` of its values that are neither NULL nor NaN."""
    # a sketch skips NULL values
    values = {m: F.when(~F.isnan(F.col(m)), F.col(m).cast("double")) for m in MEASURES}
    wide = enriched.groupBy("pickup_year", "pickup_month").agg(*(F.kll_sketch_agg_double(v, F.lit(SIZE)).alias(m) for m, v in values.items()))
    return wide.unpivot(["pickup_year", "pickup_month"], MEASURES, "measure", "sketch")


def quantile_profile(sketches: DataFrame) -> DataFrame:
    """Count and five quantiles per month and measure, and over all months (``pickup_year`` and ``pickup_month`` NULL)."""
    keys = ["pickup_year", "pickup_month", "measure"]
    merged = F.kll_merge_agg_double("sketch", F.lit(SIZE)).alias("sketch")
    months = sketches.groupBy(*keys).agg(merged)
    overall = sketches.groupBy("measure").agg(merged)
    found = months.unionByName(overall, allowMissingColumns=True).withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
    points = F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, SHARES.values()))))
    return found.withColumn("points", points).select(*keys, "value_count", *(F.col("points")[i].alias(name) for i, name in enumerate(SHARES)))
