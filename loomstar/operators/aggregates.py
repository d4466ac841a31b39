"""The report's measures as one grouped aggregation.

Every measure is a built-in aggregate that Spark computes partially on the map
side before the shuffle: sums and counts, the exact median (``percentile``
keeps a value-to-count map, so its memory grows with distinct durations, not
with rows) and the most frequent category (``mode`` with a deterministic
tie-break, again a map with one entry per category). Craftsmen grow with the data,
so the most frequent one comes from grouped counts that can spill. A key that holds
a third of all rows therefore never has to be gathered in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.scalars import PLATFORM_FEE_RATE, apply_rate, count_where, status_is, status_not_done, to_money
from loomstar.schemas import STATUS_CREATED, STATUS_DELIVERY, STATUS_DONE, STATUS_IN_PROGRESS


def most_frequent_text(value_col: str) -> Column:
    """The string with the most rows; ties go to the smallest (code-point order), NULL only wins outright.

    ``mode`` skips NULLs, so each value is encoded as '0' + value and a NULL as
    '1'. The prefix keeps the code-point order of real values and makes NULL
    sort after all of them when counts tie; the winner is decoded afterwards.
    """
    encoded = F.when(F.col(value_col).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(value_col)))
    winner = F.mode(encoded, True)
    return F.when(winner == F.lit("1"), F.lit(None).cast("string")).otherwise(F.substring(winner, 2, 1 << 30))


def most_frequent_ids(lines: DataFrame, keys: list[str], value_col: str, name: str) -> DataFrame:
    """Per ``keys`` the id with the most rows, ties going to the smallest. Ids here come from a join, so never NULL."""
    counts = lines.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(F.max_by(value_col, F.struct("_n", -F.col(value_col))).alias(name))


def spend_sum() -> Column:
    return F.sum("product_price").alias("_spend")


def measure_aggregates() -> list[Column]:
    return [
        spend_sum(),
        F.count("product_price").alias("_n_priced"),
        F.count("order_id").alias("count_order"),
        F.percentile("diff_days", F.lit(0.5)).alias("_median"),
        most_frequent_text("product_type").alias("top_product_category"),
        *status_aggregates(),
    ]


def status_aggregates() -> list[Column]:
    return [
        count_where(status_is("order_status", STATUS_CREATED)).alias("count_order_created"),
        count_where(status_is("order_status", STATUS_IN_PROGRESS)).alias("count_order_in_progress"),
        count_where(status_is("order_status", STATUS_DELIVERY)).alias("count_order_delivery"),
        count_where(status_is("order_status", STATUS_DONE)).alias("count_order_done"),
        count_where(status_not_done("order_status", STATUS_DONE)).alias("count_order_not_done"),
    ]


def money_columns(rate: Decimal = PLATFORM_FEE_RATE, spend_name: str = "customer_money_spend") -> list[Column]:
    """Finish the money measures from the raw sum and priced count, each rounded half up once."""
    spend = F.col("_spend")
    return [
        to_money(spend).alias(spend_name),
        to_money(apply_rate(spend, rate)).alias("platform_money"),
        to_money(F.when(F.col("_n_priced") > 0, spend / F.col("_n_priced"))).alias("avg_price_order"),
    ]


def median_column() -> Column:
    return F.col("_median").cast("decimal(10,1)").alias("median_time_order_completed")


def spend_measures(lines: DataFrame, keys: list[str], rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    """Only the money measures and the order count per ``keys``."""
    agg = lines.groupBy(*keys).agg(
        spend_sum(), F.count("product_price").alias("_n_priced"), F.count("order_id").alias("count_order"))
    return agg.select(*keys, *money_columns(rate), "count_order")


def report_measures(lines: DataFrame, keys: list[str], rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    """All report measures per ``keys`` from order lines (price, type, craftsman, status, diff_days)."""
    tops = most_frequent_ids(lines, keys, "craftsman_id", "top_craftsman")
    # Both sides are grouped by the keys already, so this join shuffles nothing more.
    agg = lines.groupBy(*keys).agg(*measure_aggregates()).join(tops, keys, "left")
    return agg.select(
        *keys,
        *money_columns(rate),
        "count_order",
        median_column(),
        "top_product_category",
        "top_craftsman",
        "count_order_created",
        "count_order_in_progress",
        "count_order_delivery",
        "count_order_done",
        "count_order_not_done",
    )


def top_per_group(counts: DataFrame, group_cols: list[str], value_col: str, count_col: str = "n_orders",
                  top_name: str | None = None) -> DataFrame:
    """Winner per group from pre-aggregated counts, with its count and a tie flag.

    The input already has one row per (group, value), so each window partition
    holds only the distinct values of one group, never raw rows.
    """
    from pyspark.sql import Window

    top_name = top_name or value_col
    order = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(value_col).asc_nulls_last())
    whole = Window.partitionBy(*group_cols)
    ranked = counts.withColumn("_rank", F.row_number().over(order)).withColumn(
        "_max", F.max(count_col).over(whole)
    ).withColumn("_n_at_max", F.sum(F.when(F.col(count_col) == F.col("_max"), 1).otherwise(0)).over(whole))
    return ranked.where(F.col("_rank") == 1).select(
        *group_cols,
        F.col(value_col).alias(top_name),
        F.col(count_col).alias("top_count"),
        (F.col("_n_at_max") > 1).alias("tied"),
    )
