"""How long orders stay in each status, from the history of the nightly extracts.

An order has a handful of versions, so windows over one order stay small however
many orders a buyer or workshop has; those meet only in the final grouped counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loomstar.sources.tables import Sources


def versions_by_day() -> WindowSpec:
    """An order's versions by day. Steps that all follow this one order need a single sort."""
    return Window.partitionBy("order_id").orderBy("source_table", "extract_date", "order_completion_date", "order_status")


def daily_statuses(extracts: DataFrame) -> DataFrame:
    """An order's status on each day that has a version of it, in the columns of ``extracts``.

    An order known to several source tables follows the one whose name sorts first. Of two versions on
    one day the later completion date counts, then the larger status.
    """
    day, versions = F.struct("source_table", "extract_date"), versions_by_day()
    marked = extracts.withColumn("_source", F.first("source_table", ignorenulls=True).over(versions)).withColumn(
        "_last", ~day.eqNullSafe(F.lead(day).over(versions)))
    return marked.where("_last AND source_table = _source").drop("_source", "_last")


def status_stays(extracts: DataFrame) -> DataFrame:
    """Unbroken runs of one status: (source_table, order_id, order_status, days, first_time).

    ``days`` is NULL for the stay an order is in; ``first_time`` marks an order's first stay in a status.
    """
    versions = versions_by_day()
    starts = (daily_statuses(extracts).withColumn("_nth", F.row_number().over(versions))
              .withColumn("_before", F.lag("order_status").over(versions))
              .where((F.col("_nth") == 1) | ~F.col("order_status").eqNullSafe(F.col("_before"))))
    earlier = F.collect_set("order_status").over(versions.rowsBetween(Window.unboundedPreceding, -1))
    return starts.select(
        "source_table", "order_id", "order_status",
        F.datediff(F.lead("extract_date").over(versions), "extract_date").alias("days"),
        (~F.array_contains(earlier, F.col("order_status"))).alias("first_time"))


def order_tables(sources: Sources) -> dict[str, DataFrame]:
    """The source tables that hold orders, by name."""
    return {"s1_craft_market_wide": sources.wide, "s2_orders_customers": sources.orders_customers,
            "s3_orders": sources.normalized_orders, "ext_products_orders": sources.external_orders}


def order_craftsmen(sources: Sources) -> DataFrame:
    """Each distinct craftsman that a source table gives an order."""
    return reduce(DataFrame.union, [
        table.select(F.lit(name).alias("source_table"), "order_id", "craftsman_id")
        for name, table in order_tables(sources).items()]).where("craftsman_id IS NOT NULL").distinct()


def craftsman_stage_times(sources: Sources, extracts: DataFrame) -> DataFrame:
    """Per craftsman and status: orders ever in it, orders in it now, and the median days until they moved on."""
    stays = status_stays(extracts).where("order_status IS NOT NULL")
    # Stays of equal length are counted first, so that the median is taken from few rows.
    lengths = stays.join(order_craftsmen(sources), ["source_table", "order_id"]).groupBy("craftsman_id", "order_status", "days").agg(
        F.count(F.lit(1)).alias("n_stays"), F.count_if("first_time").alias("n_first"))
    return lengths.groupBy("craftsman_id", "order_status").agg(
        F.sum("n_first").alias("n_orders"),
        F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n_stays"))), F.lit(0)).alias("n_current"),
        F.percentile("days", F.lit(0.5), F.col("n_stays")).cast("decimal(10,1)").alias("median_days"))


# Reference SQL (DuckDB dialect) for the times per craftsman and status.

CRAFTSMAN_STAGE_TIMES_SQL = """
WITH versions AS (
    SELECT * FROM order_extracts
    QUALIFY source_table = min(source_table) OVER (PARTITION BY order_id)
        AND row_number() OVER (PARTITION BY order_id, source_table, extract_date
                               ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) = 1),
starts AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_date) = 1
         OR order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY extract_date)),
stays AS (
    SELECT *, lead(extract_date) OVER (PARTITION BY order_id ORDER BY extract_date) - extract_date AS days FROM starts),
makers AS (
    SELECT 's1_craft_market_wide' AS source_table, order_id, craftsman_id FROM s1_craft_market_wide
    UNION SELECT 's2_orders_customers', order_id, craftsman_id FROM s2_orders_customers
    UNION SELECT 's3_orders', order_id, craftsman_id FROM s3_orders
    UNION SELECT 'ext_products_orders', order_id, craftsman_id FROM ext_products_orders)
SELECT craftsman_id, order_status, count(DISTINCT order_id) AS n_orders, count(*) FILTER (days IS NULL) AS n_current,
       CAST(quantile_cont(days, 0.5) AS DECIMAL(10,1)) AS median_days
FROM stays JOIN makers USING (source_table, order_id)
WHERE order_status IS NOT NULL AND craftsman_id IS NOT NULL GROUP BY craftsman_id, order_status
"""
