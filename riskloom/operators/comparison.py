"""Bootstrap intervals for the gap between two models' rank metrics.

Both models of a pair are judged on the customers that both have scored.  A draw
takes as many customers as there are, with replacement, and counts a customer's
rows as often as the customer was drawn, in both rankings alike.

Rankings are cut into blocks of rows.  How often a draw holds a customer follows
from the customer's hash, so each task finds the numbers for its own block anew,
and only totals for each block and draw are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.functions.scalar import NEGATIVE_WEIGHT
from riskloom.operators.metrics import cut_weight, group_metrics, metric_columns, ranked
from riskloom.session import materialize

PAIR = ["split", "model_a", "model_b"]
RANKING = [*PAIR, "second"]
BLOCK = [*RANKING, "block"]
KEYS = "split string, model_a string, model_b string, second boolean, block long, draw int"
BLOCK_ROWS = 2000
#: Pairs with at most this many customers are one block, and draws have exactly as many customers.  In larger
#: ones each customer's number is an independent Poisson draw, so a draw's size varies by a few percent at most.
EXACT_CUSTOMERS = 1000
#: Chance that a customer is drawn at most 0, 1, 2, ... times.
POISSON = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(20)])


def times_drawn(rows: pd.DataFrame, draws: int, seed: int) -> np.ndarray:
    """How often every draw (column) holds the customer of every row."""
    customers = int(rows["n_customers"].iloc[0])
    if customers <= EXACT_CUSTOMERS:
        place = np.unique(rows["customer_ID"].to_numpy(str), return_inverse=True)[1]
        drawn = np.random.default_rng(seed).multinomial(customers, np.full(customers, 1 / customers), draws)
        return drawn.T[place]
    streams = np.random.default_rng(seed).integers(0, 2**64, draws, np.uint64)
    mixed = rows["hash"].to_numpy(np.int64).view(np.uint64)[:, None] ^ streams
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(POISSON, (mixed >> np.uint64(11)) / 2**53, side="right")


def pairs_of_models(rows: DataFrame) -> DataFrame:
    """Every evaluation row once for each other model that scored its customer in the same split."""
    models = F.collect_set("model_name").over(Window.partitionBy("split", "customer_ID"))
    return (rows.withColumn("models", models).withColumn("other", F.explode("models")).where("other != model_name")
            .select("split", F.least("model_name", "other").alias("model_a"),
                    F.greatest("model_name", "other").alias("model_b"), (F.col("model_name") > F.col("other"))
                    .alias("second"), "customer_ID", "target", "prediction"))


def block_totals(rows: DataFrame, draws: int, seed: int) -> DataFrame:
    """Class weight and positives that each draw has in each block."""
    def add_up(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        times = times_drawn(block, draws, seed)
        return pd.DataFrame({**dict(zip(BLOCK, key)), "draw": np.arange(draws),
                             "weight": block["weight"].to_numpy(np.int64) @ times,
                             "positives": block["positive"].to_numpy(np.int64) @ times})

    return rows.groupBy(*BLOCK).applyInPandas(add_up, f"{KEYS}, weight long, positives long")


def block_areas(rows: DataFrame, before: DataFrame, draws: int, seed: int) -> DataFrame:
    """What each block adds to the sums behind the metric of each draw.

    A row drawn k times stands k times in a row; with w its weight and c the running total before it, the
    copies' running totals are c + w, c + 2w, ..., c + kw.
    """
    def add_up(key: tuple, block: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        block, start = block.sort_values("rank"), start.sort_values("draw")
        times = times_drawn(block, draws, seed)
        weight = block["weight"].to_numpy(np.int64)[:, None]
        positive = block["positive"].to_numpy(np.int64)[:, None]
        copies = times * (times + 1) // 2
        weight_before = start["weight_before"].to_numpy() + np.cumsum(weight * times, 0) - weight * times
        positives_before = start["positives_before"].to_numpy() + np.cumsum(positive * times, 0) - positive * times
        in_cut = np.clip(start["cut"].to_numpy() - weight_before, 0, times)
        return pd.DataFrame({**dict(zip(BLOCK, key)), "draw": start["draw"].to_numpy(),
                             "positive_area": (weight * (times * positives_before + positive * copies)).sum(0),
                             "weight_area": (weight * (times * weight_before + weight * copies)).sum(0),
                             "cut_positives": (positive * in_cut).sum(0)})

    return rows.groupBy(*BLOCK).cogroup(before.groupBy(*BLOCK)).applyInPandas(
        add_up, f"{KEYS}, positive_area long, weight_area long, cut_positives long")


def drawn_metrics(rows: DataFrame, draws: int, seed: int) -> DataFrame:
    """The rank metric of each ranking in each draw; null where a draw has one class only."""
    ranking = Window.partitionBy(*RANKING, "draw")
    earlier = ranking.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (block_totals(rows, draws, seed)
              .withColumn("weight_before", F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
              .withColumn("positives_before", F.coalesce(F.sum("positives").over(earlier), F.lit(0)))
              .withColumn("all_weight", F.sum("weight").over(ranking))
              .withColumn("all_positives", F.sum("positives").over(ranking))
              .withColumn("cut", cut_weight(F.col("all_weight"))))
    before = materialize(before)
    sums = block_areas(rows, before, draws, seed).groupBy(*RANKING, "draw").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("positive_area", "weight_area", "cut_positives")])
    whole = before.groupBy(*RANKING, "draw").agg(F.max("all_weight").alias("w"), F.max("all_positives").alias("p"))
    negatives = ((F.col("w") - F.col("p")) / NEGATIVE_WEIGHT).cast("long")
    metric = metric_columns(F.col("p"), negatives, F.col("positive_area"), F.col("weight_area"),
                            F.col("cut_positives"))[2]
    return sums.join(whole, [*RANKING, "draw"]).select(*RANKING, "draw", metric.alias("metric"))


def compare_models(rows: DataFrame, draws: int = 1000, seed: int = 42) -> DataFrame:
    """Both metrics of every pair of models and the middle 95% of their gap over random draws of customers.

    ``rows`` are evaluation rows (model_name, split, customer_ID, prediction, target).  An interval without
    zero says that the better ranking is unlikely to be chance.  ``low`` and ``high`` are null where a pair's
    customers are all of one class.
    """
    order = ranked(pairs_of_models(rows), RANKING).select(
        *RANKING, "customer_ID", "rank", "weight", "cum_weight", "cum_pos", "total_weight", "group_rows", "positives",
        "negatives", (F.col("target") == 1).cast("int").alias("positive"), F.xxhash64("customer_ID").alias("hash"))
    order = materialize(order)

    def by_model(metrics: DataFrame, *keys: str) -> DataFrame:
        return metrics.groupBy(*PAIR, *keys).agg(F.max(F.when(~F.col("second"), F.col("metric"))).alias("metric_a"),
                                                 F.max(F.when(F.col("second"), F.col("metric"))).alias("metric_b"))

    customers = order.where("second").groupBy(*PAIR).agg(F.count_distinct("customer_ID").alias("n_customers"))
    block = F.when(F.col("n_customers") <= EXACT_CUSTOMERS, 0).otherwise(F.expr(f"(rank - 1) div {BLOCK_ROWS}"))
    blocks = order.join(customers, PAIR).select(*RANKING, block.cast("long").alias("block"), "customer_ID", "hash",
                                                "n_customers", "rank", "weight", "positive")
    gaps = (by_model(drawn_metrics(blocks, draws, seed), "draw").groupBy(*PAIR)
            .agg(F.percentile(F.col("metric_a") - F.col("metric_b"), F.array(F.lit(0.025), F.lit(0.975))).alias("gap")))
    return (customers.join(by_model(group_metrics(order, RANKING)), PAIR).join(gaps, PAIR)
            .select(*PAIR, "n_customers", "metric_a", "metric_b", F.col("gap")[0].alias("low"),
                    F.col("gap")[1].alias("high")))
