"""Positions and ranks over ranges equal those of one sorted list."""
from pyspark.sql import functions as F

from paddock.operators.relational import latest_per_key, rank_over_ranges, with_positions


def test_ranks_with_many_ties(spark):
    values = [i * i % 23 / 7 if i % 10 else None for i in range(500)] + [1.5] * 300
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v DOUBLE").repartition(9)
    order = sorted(values, key=lambda v: (v is None, -(v or 0)))
    found = rank_over_ranges(df, "v", "place")
    assert found.columns == ["id", "v", "place"]
    assert {r.id: r.place for r in found.collect()} == {i: order.index(v) + 1 for i, v in enumerate(values)}


def test_positions_within_a_hot_group(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i * 37 % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "g STRING, v INT").repartition(9)
    lists = {g: sorted(v for h, v in rows if h == g) for g, _ in rows}
    for r in with_positions(df, ["v"], ["g"]).collect():
        assert lists[r.g][r.position] == r.v
    assert with_positions(df.where(F.lit(False)), ["v"]).count() == 0


def test_rows_of_a_large_table_stay_in_place_for_the_latest_delivery(spark):
    """Without statistics that call the list of deliveries small, it is still broadcast."""
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "b", 2), (2, "a", 3), (None, "a", 4), (None, "b", 5), (3, None, 6)], "k INT, file_date STRING, v INT")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = latest_per_key(df, "k")
        assert "SortMergeJoin" not in latest._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.v for r in latest.collect()) == [2, 2, 3, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
