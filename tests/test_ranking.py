"""Running totals over a global order, on rows invented for the test."""

from itertools import groupby

from pyspark.sql import functions as F

from riskloom.operators.ranking import ranked_running_totals


def test_totals_go_on_across_buckets_and_batches_in_one_shuffle(spark):
    rows = [(None if i % 3 == 0 else f"g{i % 3}", i * 37 % 101, i % 5, f"payload {i}") for i in range(101)]
    table = spark.createDataFrame(rows, "g string, x int, v int, payload string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = ranked_running_totals(table, ["g"], [F.col("x").desc()], {"v": F.col("v")}, rows_per_bucket=15)
        got = {r["payload"]: (r["rank"], r["cum_v"], r["total_v"], r["group_rows"]) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want, group = {}, lambda r: r[0] or ""
    for _, own in groupby(sorted(rows, key=lambda r: (group(r), -r[1])), group):
        own, total = list(own), 0
        for rank, (_, _, v, payload) in enumerate(own, 1):
            total += v
            want[payload] = (rank, total, sum(r[2] for r in own), len(own))
    assert got == want
    plans = [found._jdf.queryExecution().optimizedPlan()]
    while plans:  # a window over the rows themselves would shuffle them again
        plan = plans.pop()
        assert plan.nodeName() != "Window" or "payload" not in plan.output().mkString(",")
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
