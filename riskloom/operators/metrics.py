"""Class-weighted rank metrics of default-risk scores.

Definitions (per group, e.g. model and split): each evaluation row has a
target y and weight w = 20 if y == 0 else 1.  P positives, N negatives,
W = 20N + P.  Rows are ranked by score descending, then entity key, then
target ascending; cw and cp are the running weight and positive count,
current row included.

* top-four capture D: positives with cw <= floor(0.04 W), over P;
* weighted Gini g(order) = sum w * (cp / P - cw / W); G = g(rank order) /
  g(target-descending order), the latter in closed form;
* metric M = (G + D) / 2.  All three are null unless P > 0 and N > 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.functions.scalar import NEGATIVE_WEIGHT, TOP_FRACTION, class_weight
from riskloom.operators.ranking import ranked_running_totals

KEY = "customer_ID"


def evaluation_rows(scores: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct usable score rows joined to distinct label rows on the key."""
    p = F.col("prediction")
    s = scores.where(p.isNotNull() & ~F.isnan(p)).distinct()
    lab = labels.select(key, "target").distinct()
    return s.join(lab, key, "inner")


def rank_order(score: str = "prediction", key: str = KEY, label: str = "target") -> list[Column]:
    return [F.col(score).desc(), F.col(key).asc(), F.col(label).asc()]


def ranked(rows: DataFrame, group_cols: list[str], score: str = "prediction", key: str = KEY,
           label: str = "target", rows_per_bucket: int | None = None) -> DataFrame:
    """Rows with rank, weight, cum_weight, cum_pos and the group totals."""
    y = F.col(label)
    r = ranked_running_totals(
        rows.withColumn("weight", class_weight(y).cast("int")),
        group_cols, rank_order(score, key, label),
        {"weight": F.col("weight").cast("long"), "pos": (y == 1).cast("long")},
        rows_per_bucket=rows_per_bucket)
    return (r.withColumn("positives", F.col("total_pos"))
            .withColumn("negatives", F.col("group_rows") - F.col("total_pos")))


def cut_weight(total_weight: Column) -> Column:
    return F.floor(F.lit(TOP_FRACTION) * total_weight.cast("double")).cast("long")


def _ideal_gini(p: Column, n: Column) -> Column:
    """g of the target-descending order in closed form."""
    p, n = p.cast("double"), n.cast("double")
    w = F.lit(float(NEGATIVE_WEIGHT)) * n + p
    nw = float(NEGATIVE_WEIGHT)
    return ((p + 1) / 2 - p * (p + 1) / (2 * w)
            + nw * n - (nw * n * p + nw * nw * n * (n + 1) / 2) / w)


def metric_columns(p: Column, n: Column, s_cp: Column, s_cw: Column, cut_pos: Column):
    """(capture, gini, metric) from group totals and weighted running sums."""
    both = (p > 0) & (n > 0)
    pd, nd = p.cast("double"), n.cast("double")
    w = F.lit(float(NEGATIVE_WEIGHT)) * nd + pd
    capture = F.when(both, cut_pos.cast("double") / pd)
    g = s_cp.cast("double") / pd - s_cw.cast("double") / w
    gini = F.when(both, g / _ideal_gini(p, n))
    return capture, gini, F.when(both, (gini + capture) / 2)


def group_metrics(r: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: n_rows, capture, gini, metric from ranked rows."""
    w, cw, cp = F.col("weight"), F.col("cum_weight"), F.col("cum_pos")
    limit = cut_weight(F.col("total_weight"))
    agg = r.groupBy(*group_cols).agg(
        F.max("group_rows").alias("n_rows"),
        F.max("positives").alias("_p"),
        F.max("negatives").alias("_n"),
        F.sum((w * cp).cast("decimal(38,0)")).alias("_s_cp"),
        F.sum((w * cw).cast("decimal(38,0)")).alias("_s_cw"),
        F.coalesce(F.max(F.when(cw <= limit, cp)), F.lit(0)).alias("_cut_pos"),
    )
    capture, gini, metric = metric_columns(F.col("_p"), F.col("_n"), F.col("_s_cp"), F.col("_s_cw"),
                                           F.col("_cut_pos"))
    return agg.select(*group_cols, F.col("n_rows").cast("long").alias("n_rows"),
                      capture.alias("capture"), gini.alias("gini"), metric.alias("metric"))


def class_totals(rows: DataFrame, group_cols: list[str], label: str = "target") -> DataFrame:
    y = F.col(label)
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(y == 1, 1)).alias("positives"))
    p, n = F.col("positives"), F.col("n_rows") - F.col("positives")
    wt = F.lit(NEGATIVE_WEIGHT) * n + p
    return agg.select(*group_cols, F.col("n_rows").cast("long"), p.cast("long").alias("positives"),
                      n.cast("long").alias("negatives"), wt.cast("long").alias("total_weight"),
                      cut_weight(wt).alias("cut_weight"))


def log_loss(rows: DataFrame, group_cols: list[str], label: str = "target", eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col("prediction"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return rows.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                         F.avg(loss).alias("log_loss"))


def approximate_metrics(rows: DataFrame, group_cols: list[str], score: str = "prediction",
                        label: str = "target", mantissa_bits: int = 12) -> DataFrame:
    """Rank metric from a score histogram, with no global sort.

    Scores fall into deterministic bins of relative width 2**-mantissa_bits
    (by binary exponent and leading mantissa bits, so bin order is score
    order).  One aggregation counts rows, positives and weights per (group,
    bin); a window over that histogram gives the totals before each bin.
    Inside a bin the rows are treated as randomly ordered: cp and cw take
    their expected values and the top cut is interpolated linearly.  Only
    integers are summed before the final division, so every run gives the
    same result.
    """
    s = F.col(score).cast("double")
    y = F.col(label)
    a = F.abs(s)
    e = F.floor(F.log2(a))
    m = F.floor((a / F.pow(F.lit(2.0), e) - 1) * F.lit(float(2 ** mantissa_bits)))
    mag = (e + 1100) * F.lit(float(2 ** mantissa_bits)) + m
    bin_ = F.when(s == 0, F.lit(0.0)).when(s > 0, mag + 1).otherwise(-(mag + 1))
    hist = (rows.withColumn("_bin", bin_.cast("long"))
            .groupBy(*group_cols, "_bin").agg(
                F.count(F.when(y == 1, 1)).alias("_bp"),
                F.count(F.when(y != 1, 1)).alias("_bn")))
    from pyspark.sql import Window
    order = Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    nw = NEGATIVE_WEIGHT
    bw = F.col("_bp") + F.lit(nw) * F.col("_bn")
    h = hist.select(
        *group_cols, "_bp", "_bn", bw.alias("_bw"),
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_cp0"),
        F.coalesce(F.sum(bw).over(before), F.lit(0)).alias("_cw0"),
        F.sum("_bp").over(whole).alias("_P"),
        F.sum("_bn").over(whole).alias("_N"),
    )
    pb, nb, wb, cp0, cw0 = (F.col(c).cast("decimal(38,0)") for c in ("_bp", "_bn", "_bw", "_cp0", "_cw0"))
    P, N = F.col("_P"), F.col("_N")
    W = (F.lit(nw) * N + P).cast("double")
    limit = F.floor(F.lit(TOP_FRACTION) * W)
    # Twice the expected sum of w*cp and of w*cw inside a bin whose rows are
    # in random order; integers, so the sums are exact and order-free.
    s_cp2 = pb * (2 * cp0 + pb + 1) + F.lit(nw) * nb * (2 * cp0 + pb)
    s_cw2 = 2 * wb * cw0 + wb * wb + pb + F.lit(nw * nw) * nb
    end = F.col("_cw0") + F.col("_bw")
    full = F.when(end <= limit, F.col("_bp")).otherwise(F.lit(0))
    part = F.when((F.col("_cw0") < limit) & (end > limit),
                  F.col("_bp").cast("double") * (limit - F.col("_cw0")) / F.col("_bw").cast("double"))
    agg = h.groupBy(*group_cols).agg(
        F.max("_P").alias("_p"), F.max("_N").alias("_n"),
        F.sum(s_cp2).alias("_s_cp2"), F.sum(s_cw2).alias("_s_cw2"),
        F.sum(full).alias("_cut_full"), F.max(part).alias("_cut_part"))
    cut = F.col("_cut_full").cast("double") + F.coalesce(F.col("_cut_part"), F.lit(0.0))
    capture, gini, metric = metric_columns(F.col("_p"), F.col("_n"), F.col("_s_cp2").cast("double") / 2,
                                           F.col("_s_cw2").cast("double") / 2, cut)
    return agg.select(*group_cols, capture.alias("capture"), gini.alias("gini"), metric.alias("metric"))
