"""How long the figures of a month keep changing after it ends.

Every version of an order adds what it changes to its month's totals: the order becomes known, or becomes
done, or is reopened. These changes are summed by month first; running totals then go over a few rows a month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.functions.scalars import month_label
from loomstar.plans.stages import daily_statuses, order_tables
from loomstar.schemas import STATUS_DONE
from loomstar.sources.tables import Sources


def order_months(sources: Sources) -> DataFrame:
    """The first day of the month in which a source table says that an order was created, the earliest if several."""
    dates = reduce(DataFrame.union, [table.select(F.lit(name).alias("source_table"), "order_id", "order_created_date")
                                     for name, table in order_tables(sources).items()])
    return dates.where("order_created_date IS NOT NULL").groupBy("source_table", "order_id").agg(
        F.trunc(F.min("order_created_date"), "month").alias("month"))


def report_month_maturity(sources: Sources, extracts: DataFrame) -> DataFrame:
    """Orders of each month known, and done, by the end of that month and of every later one up to the last extract."""
    done = F.when(F.col("order_status") == STATUS_DONE, 1).otherwise(0)
    by_date = Window.partitionBy("order_id").orderBy("extract_date")
    changes = daily_statuses(extracts).withColumn("_done", done).select(
        "source_table", "order_id", "extract_date", F.when(F.row_number().over(by_date) == 1, 1).otherwise(0).alias("_known"),
        (F.col("_done") - F.lag("_done", 1, 0).over(by_date)).alias("_done"))
    later = F.months_between(F.trunc("extract_date", "month"), "month").cast("int")
    monthly = changes.join(order_months(sources), ["source_table", "order_id"]).groupBy(
        "month", F.greatest(later, F.lit(0)).alias("months_later")).agg(F.sum("_known").alias("_known"), F.sum("_done").alias("_done"))

    last = F.lit(extracts.agg(F.trunc(F.max("extract_date"), "month")).first()[0]).cast("date")
    months = monthly.select("month").distinct().where(F.col("month") <= last)
    grid = months.select("month", F.explode(F.sequence(F.lit(0), F.months_between(last, "month").cast("int"))).alias("months_later"))
    so_far = Window.partitionBy("month").orderBy("months_later")
    return grid.join(monthly, ["month", "months_later"], "left").select(
        month_label("month").alias("report_period"), "months_later",
        F.coalesce(F.sum("_known").over(so_far), F.lit(0)).alias("n_orders"),
        F.coalesce(F.sum("_done").over(so_far), F.lit(0)).alias("n_done"))


# Reference SQL (DuckDB dialect): looks up the latest version of every order at the end of every month.

REPORT_MONTH_MATURITY_SQL = """
WITH versions AS (
    SELECT * FROM order_extracts
    QUALIFY source_table = min(source_table) OVER (PARTITION BY order_id)
        AND row_number() OVER (PARTITION BY order_id, source_table, extract_date
                               ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) = 1),
dates AS (
    SELECT 's1_craft_market_wide' AS source_table, order_id, order_created_date FROM s1_craft_market_wide
    UNION ALL SELECT 's2_orders_customers', order_id, order_created_date FROM s2_orders_customers
    UNION ALL SELECT 's3_orders', order_id, order_created_date FROM s3_orders
    UNION ALL SELECT 'ext_products_orders', order_id, order_created_date FROM ext_products_orders),
created AS (SELECT source_table, order_id, date_trunc('month', min(order_created_date)) AS month
            FROM dates WHERE order_created_date IS NOT NULL GROUP BY ALL),
dated AS (SELECT v.*, c.month FROM versions v JOIN created c USING (source_table, order_id)),
ends AS (
    SELECT month, k AS months_later, last_day(month + to_months(CAST(k AS INTEGER))) AS month_end
    FROM (SELECT DISTINCT month, (SELECT max(extract_date) FROM order_extracts) AS last FROM dated),
         range(0, 1000) AS steps(k)
    WHERE month + to_months(CAST(k AS INTEGER)) <= last)
SELECT strftime(e.month, '%Y-%m') AS report_period, CAST(e.months_later AS INTEGER) AS months_later,
       count(DISTINCT d.order_id) AS n_orders,
       (SELECT count(*) FROM (SELECT arg_max(coalesce(order_status, ''), extract_date) AS status FROM dated i
                              WHERE i.month = e.month AND i.extract_date <= e.month_end GROUP BY order_id)
        WHERE status = 'done') AS n_done
FROM ends e LEFT JOIN dated d ON d.month = e.month AND d.extract_date <= e.month_end
GROUP BY e.month, e.months_later, e.month_end
"""
