"""Repeated trip rows are counted by whole rows, after these were dealt out to small tasks."""

from triplake.operators import quality


def test_repeated_rows_are_dealt_out_before_they_are_counted(spark):
    nan = float("nan")
    rows = [("a", 0.0, 1), ("a", -0.0, 1), ("a", nan, None), ("a", nan, None), ("a", None, None), ("b", 0.0, 1), (None, 2.0, 2), (None, 2.0, 2), (None, 2.0, 2)]
    counted = quality.repeated_rows_by_file(spark.createDataFrame(rows, "source_file string, amount double, zone long"))
    assert {tuple(r) for r in counted.collect()} == {("a", 5, 3, 2), ("b", 1, 1, 0), (None, 3, 1, 2)}
    first_shuffle = counted._jdf.queryExecution().sparkPlan().toString().rpartition("Exchange")
    assert first_shuffle[1] and "Aggregate" not in first_shuffle[2]
