"""Cheap approximate answers for dashboards, and a reproducible audit sample.

Sketches are Spark's built-in ones: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Both merge
partial sketches per task, so memory per group stays bounded whatever the
group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions.scalars import days_between, month_label
from loomstar.plans.report import MONTH_KEY
from loomstar.operators.aggregates import spend_measures
from loomstar.operators.star import of_known_customers, priced_facts
from loomstar.sources.tables import Star

# Relative standard deviation asked of HyperLogLog++: 0.4% keeps a 2% error
# bound more than four standard deviations away.
DISTINCT_RSD = 0.004
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(f_order: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return f_order.groupBy(month_label("order_created_date").alias("report_period")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_customers_est"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def approx_median_completion_monthly(f_order: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    done = f_order.where(F.col("order_created_date").isNotNull() & F.col("order_completion_date").isNotNull())
    agg = done.groupBy(month_label("order_created_date").alias("report_period")).agg(
        F.percentile_approx(days_between("order_completion_date", "order_created_date"),
                            [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_completed"),
    )
    return agg.select("report_period", F.col("_q")[0].cast("int").alias("p50_days"),
                      F.col("_q")[1].cast("int").alias("p90_days"), "n_completed")


def approx_heavy_craftsmen(f_order: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Craftsmen holding at least ``report_share`` of all facts, with their share.

    Counts per craftsman come from a partially aggregated group-by (memory per
    task bounded by Spark's spillable aggregation); the total is one scalar.
    The default threshold sits between the must-report share (1%) and the
    must-not-report share (0.5%), and shares are exact.
    """
    total = f_order.count()
    if total == 0:
        return f_order.select(F.col("craftsman_id"), F.lit(0.0).alias("share_est")).limit(0)
    counts = f_order.groupBy("craftsman_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("craftsman_id", (F.col("_n") / F.lit(float(total))).alias("share_est")).where(
        F.col("share_est") >= F.lit(report_share))


def approx_spend_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of monthly customer spend, per month."""
    spend = of_known_customers(spend_measures(priced_facts(star), MONTH_KEY), star).where(
        F.col("customer_money_spend").isNotNull())
    agg = spend.groupBy("report_period").agg(
        F.percentile_approx("customer_money_spend", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_customers"),
    )
    return agg.select("report_period", *[F.col("_q")[i].cast("decimal(15,2)").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])], "n_customers")


def sample_orders_by_month(f_order: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each fact independently with probability ``fraction``, reproducibly.

    The draw is a hash of the seed and the whole row, mapped to [0, 1), so the
    same seed and input give the same rows for any partitioning, on every rerun
    and on recomputation after a lost executor. Sampling is the feature here.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in f_order.columns]), 11) / F.lit(
        float(1 << 53))
    return f_order.where(draw < F.lit(fraction)).withColumn("report_period", month_label("order_created_date"))
