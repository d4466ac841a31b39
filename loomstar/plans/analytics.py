"""Reports over the star beyond the per-customer report: the selling side, categories,
platform totals, cohorts, leaders, backlog, completion speed and loyalty.

All of them start from the same order lines as the customer report and are
grouped aggregations with map-side partial aggregation, so the wholesale buyer
or the large workshop never has to sit in one task as raw rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.functions.scalars import (
    PLATFORM_FEE_RATE, apply_rate, count_where, date_literal, days_between, month_label,
    months_between_periods, status_is, to_money,
)
from loomstar.operators.aggregates import (
    median_column, most_frequent_text, status_aggregates,
)
from loomstar.operators.star import of_known_customers, priced_facts
from loomstar.schemas import OPEN_STATUSES, STATUS_DONE
from loomstar.sources.tables import Star


def report_lines(star: Star) -> DataFrame:
    """Priced lines of facts whose customer row exists (existence only, no customer columns)."""
    return priced_facts(star).join(star.d_customer.select("customer_id"), "customer_id", "left_semi")


def craftsman_monthly_report(star: Star, rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    """Per craftsman and month: gross, fee, the craftsman's share, counts, median, top type, buyers."""
    lines = report_lines(star)
    agg = lines.groupBy("craftsman_id", "report_period").agg(
        F.sum("product_price").alias("_spend"),
        F.count("product_price").alias("_n_priced"),
        F.count("order_id").alias("count_order"),
        F.percentile("diff_days", F.lit(0.5)).alias("_median"),
        count_where(status_is("order_status", STATUS_DONE)).alias("count_order_done"),
        count_where(F.col("order_status") != F.lit(STATUS_DONE)).alias("count_order_not_done"),
        most_frequent_text("product_type").alias("top_product_category"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    spend = F.col("_spend")
    craftsmen = star.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email")
    return agg.join(craftsmen, "craftsman_id", "inner").select(
        "craftsman_id", "report_period", "craftsman_name", "craftsman_email",
        to_money(spend).alias("craftsman_money_gross"),
        to_money(apply_rate(spend, rate)).alias("platform_money"),
        to_money(apply_rate(spend, Decimal(1) - rate)).alias("craftsman_money"),
        "count_order",
        to_money(F.when(F.col("_n_priced") > 0, spend / F.col("_n_priced"))).alias("avg_price_order"),
        median_column(),
        "count_order_done", "count_order_not_done", "top_product_category", "n_customers",
    )


def product_type_monthly(star: Star) -> DataFrame:
    """Sales per product type and month; a NULL type is its own group."""
    lines = report_lines(star)
    agg = lines.groupBy("product_type", "report_period").agg(
        F.count(F.lit(1)).alias("count_order"),
        F.sum("product_price").alias("_revenue"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("craftsman_id").alias("n_craftsmen"),
        F.percentile("diff_days", F.lit(0.5)).alias("_median"),
        count_where(status_is("order_status", STATUS_DONE)).alias("_done"),
    )
    return agg.select(
        "product_type", "report_period", "count_order",
        F.coalesce(F.col("_revenue"), F.lit(Decimal("0.00"))).cast("decimal(25,2)").alias("revenue"),
        "n_customers", "n_craftsmen", median_column(),
        (F.col("_done") / F.col("count_order")).cast("double").alias("done_share"),
    )


def monthly_platform_revenue(star: Star, rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    """Marketplace totals per month. The fee sums the report's per-customer rounded fees."""
    pairs = of_known_customers(priced_facts(star).groupBy("customer_id", "report_period", "craftsman_id").agg(
        F.sum("product_price").alias("_spend"),
        F.count(F.lit(1)).alias("_n"),
        count_where(status_is("order_status", STATUS_DONE)).alias("_done"),
    ), star)
    per_customer = pairs.groupBy("customer_id", "report_period").agg(
        F.sum("_spend").alias("_spend"), F.sum("_n").alias("_n"), F.sum("_done").alias("_done"))
    totals = per_customer.groupBy("report_period").agg(
        F.sum("_spend").cast("decimal(25,2)").alias("gross"),
        F.sum(to_money(apply_rate(F.col("_spend"), rate))).cast("decimal(25,2)").alias("platform_money"),
        F.sum("_n").alias("count_order"),
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("_done").alias("count_order_done"),
    )
    craftsmen = pairs.groupBy("report_period").agg(F.count_distinct("craftsman_id").alias("n_craftsmen"))
    return totals.join(craftsmen, "report_period").select(
        "report_period", "gross", "platform_money", "count_order", "n_customers", "n_craftsmen", "count_order_done"
    )


def customer_cohorts(star: Star) -> DataFrame:
    """Retention by first-order month: active members and their spend in each later month."""
    monthly = of_known_customers(priced_facts(star).groupBy("customer_id", "report_period").agg(
        F.sum("product_price").alias("_spend")), star)
    per_customer = Window.partitionBy("customer_id")
    with_cohort = monthly.withColumn("cohort", F.min("report_period").over(per_customer)).withColumn(
        "months_since", months_between_periods("report_period", "cohort")
    )
    grid = with_cohort.groupBy("cohort", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_spend").cast("decimal(25,2)").alias("spend"),
    )
    # Every member is active in the cohort month itself, so that cell is the cohort size.
    per_cohort = Window.partitionBy("cohort")
    return grid.withColumn(
        "cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(per_cohort)
    ).select("cohort", "months_since", "active_customers", "spend", "cohort_size")


def top_customers_by_spend(star: Star, k: int = 100) -> DataFrame:
    """The k customers with the largest lifetime gross spend; a top-k report, so the limit is the feature."""
    lines = priced_facts(star)
    per_customer = lines.groupBy("customer_id").agg(
        F.sum("product_price").alias("spend"), F.count(F.lit(1)).alias("count_order")
    ).where(F.col("spend").isNotNull())
    named = per_customer.join(star.d_customer.select("customer_id", "customer_name"), "customer_id", "inner")
    top = named.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "customer_name",
        F.col("spend").cast("decimal(25,2)").alias("spend"), "count_order",
    )


def age_band(days) -> "F.Column":
    return (
        F.when(days <= 7, F.lit("0-7"))
        .when(days <= 30, F.lit("8-30"))
        .when(days <= 90, F.lit("31-90"))
        .otherwise(F.lit("91+"))
    )


def open_order_backlog(f_order: DataFrame, as_of: dt.date) -> DataFrame:
    """Open facts created on or before ``as_of``, by status and age band."""
    as_of_col = date_literal(as_of)
    open_facts = f_order.where(
        F.col("order_status").isin(*OPEN_STATUSES) & (F.col("order_created_date") <= as_of_col)
    )
    banded = open_facts.withColumn("age_band", age_band(F.datediff(as_of_col, F.col("order_created_date"))))
    return banded.groupBy("order_status", "age_band").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("craftsman_id").alias("n_craftsmen"),
        F.min("order_created_date").alias("oldest"),
    )


def completion_time_by_craftsman(f_order: DataFrame) -> DataFrame:
    """Exact median and 90th percentile completion days of done orders, per craftsman and year."""
    done = f_order.where(
        status_is("order_status", STATUS_DONE)
        & F.col("order_created_date").isNotNull()
        & F.col("order_completion_date").isNotNull()
    ).withColumn("diff_days", days_between("order_completion_date", "order_created_date"))
    agg = done.groupBy("craftsman_id", F.year("order_created_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_done"),
        F.percentile("diff_days", F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    )
    return agg.select(
        "craftsman_id", F.col("year").cast("int").alias("year"), "n_done",
        F.col("_p")[0].cast("double").alias("p50_days"), F.col("_p")[1].cast("double").alias("p90_days"),
    )


def repeat_buyers_by_craftsman(star: Star) -> DataFrame:
    """Per craftsman: buyers, and buyers who came back in a second month."""
    months = of_known_customers(
        priced_facts(star).select("craftsman_id", "customer_id", "report_period").distinct(), star)
    per_pair = months.groupBy("craftsman_id", "customer_id").agg(F.count(F.lit(1)).alias("_months"))
    agg = per_pair.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("n_customers"), count_where(F.col("_months") >= 2).alias("n_repeat")
    )
    return agg.withColumn("repeat_share", (F.col("n_repeat") / F.col("n_customers")).cast("double"))


REPORT_LINES_SQL = """
lines AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.product_id, p.product_price, p.product_type,
           f.order_status,
           CAST(date_diff('day', f.order_created_date, f.order_completion_date) AS INTEGER) AS diff_days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_product p ON p.product_id = f.product_id
)"""


def _half_up_avg_sql(expr: str) -> str:
    return f"""CASE WHEN count({expr}) > 0 THEN CAST(
        sign(sum(CAST({expr} * 100 AS HUGEINT)))
        * ((2 * abs(sum(CAST({expr} * 100 AS HUGEINT))) + count({expr})) // (2 * count({expr}))) / 100.0
        AS DECIMAL(15,2)) END"""


CRAFTSMAN_MONTHLY_REPORT_SQL = f"""
WITH {REPORT_LINES_SQL},
m AS (
    SELECT craftsman_id, report_period,
           CAST(sum(product_price) AS DECIMAL(15,2)) AS craftsman_money_gross,
           CAST(CAST(sum(product_price) AS DECIMAL(38,2)) * 0.1 AS DECIMAL(15,2)) AS platform_money,
           CAST(CAST(sum(product_price) AS DECIMAL(38,2)) * 0.9 AS DECIMAL(15,2)) AS craftsman_money,
           count(order_id) AS count_order,
           {_half_up_avg_sql("product_price")} AS avg_price_order,
           CAST(quantile_cont(diff_days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done,
           count(DISTINCT customer_id) AS n_customers
    FROM lines GROUP BY craftsman_id, report_period),
t AS (
    SELECT craftsman_id, report_period, product_type FROM (
        SELECT craftsman_id, report_period, product_type,
               row_number() OVER (PARTITION BY craftsman_id, report_period
                                  ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
        FROM lines GROUP BY craftsman_id, report_period, product_type) WHERE rn = 1)
SELECT m.craftsman_id, m.report_period, k.craftsman_name, k.craftsman_email, m.craftsman_money_gross,
       m.platform_money, m.craftsman_money, m.count_order, m.avg_price_order, m.median_time_order_completed,
       m.count_order_done, m.count_order_not_done, t.product_type AS top_product_category, m.n_customers
FROM m JOIN t USING (craftsman_id, report_period) JOIN d_craftsman k ON k.craftsman_id = m.craftsman_id
"""

PRODUCT_TYPE_MONTHLY_SQL = f"""
WITH {REPORT_LINES_SQL}
SELECT product_type, report_period, count(*) AS count_order,
       CAST(coalesce(sum(product_price), 0) AS DECIMAL(25,2)) AS revenue,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT craftsman_id) AS n_craftsmen,
       CAST(quantile_cont(diff_days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS DOUBLE) / count(*) AS done_share
FROM lines GROUP BY product_type, report_period
"""

MONTHLY_PLATFORM_REVENUE_SQL = f"""
WITH {REPORT_LINES_SQL},
pc AS (SELECT customer_id, report_period, sum(product_price) AS spend, count(*) AS n,
              count(*) FILTER (WHERE order_status = 'done') AS done
       FROM lines GROUP BY customer_id, report_period),
k AS (SELECT report_period, count(DISTINCT craftsman_id) AS n_craftsmen FROM lines GROUP BY report_period)
SELECT pc.report_period, CAST(sum(spend) AS DECIMAL(25,2)) AS gross,
       CAST(sum(CAST(CAST(spend AS DECIMAL(38,2)) * 0.1 AS DECIMAL(15,2))) AS DECIMAL(25,2)) AS platform_money,
       CAST(sum(n) AS BIGINT) AS count_order, count(*) AS n_customers, k.n_craftsmen,
       CAST(sum(done) AS BIGINT) AS count_order_done
FROM pc JOIN k USING (report_period) GROUP BY pc.report_period, k.n_craftsmen
"""

CUSTOMER_COHORTS_SQL = f"""
WITH {REPORT_LINES_SQL},
cm AS (SELECT customer_id, report_period, sum(product_price) AS spend FROM lines GROUP BY 1, 2),
co AS (SELECT customer_id, min(report_period) AS cohort FROM cm GROUP BY 1),
g AS (SELECT co.cohort,
             CAST(date_diff('month', strptime(co.cohort || '-01', '%Y-%m-%d'),
                            strptime(cm.report_period || '-01', '%Y-%m-%d')) AS INTEGER) AS months_since,
             count(*) AS active_customers, CAST(sum(cm.spend) AS DECIMAL(25,2)) AS spend
      FROM cm JOIN co USING (customer_id) GROUP BY 1, 2),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT g.cohort, g.months_since, g.active_customers, g.spend, sz.cohort_size FROM g JOIN sz USING (cohort)
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {REPORT_LINES_SQL},
s AS (SELECT customer_id, sum(product_price) AS spend, count(*) AS count_order
      FROM lines GROUP BY customer_id HAVING sum(product_price) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY s.spend DESC, s.customer_id) AS INTEGER) AS rank,
       s.customer_id, c.customer_name, CAST(s.spend AS DECIMAL(25,2)) AS spend, s.count_order
FROM s JOIN d_customer c USING (customer_id)
ORDER BY s.spend DESC, s.customer_id LIMIT 100
"""

OPEN_ORDER_BACKLOG_SQL = """
SELECT order_status,
       CASE WHEN d <= 7 THEN '0-7' WHEN d <= 30 THEN '8-30' WHEN d <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       count(*) AS n_orders, count(DISTINCT craftsman_id) AS n_craftsmen, min(order_created_date) AS oldest
FROM (SELECT *, date_diff('day', order_created_date, DATE '2024-12-15') AS d FROM f_order
      WHERE order_status IN ('created', 'in progress', 'delivery') AND order_created_date <= DATE '2024-12-15')
GROUP BY 1, 2
"""

COMPLETION_TIME_BY_CRAFTSMAN_SQL = """
SELECT craftsman_id, CAST(year(order_created_date) AS INTEGER) AS year, count(*) AS n_done,
       CAST(quantile_cont(d, 0.5) AS DOUBLE) AS p50_days, CAST(quantile_cont(d, 0.9) AS DOUBLE) AS p90_days
FROM (SELECT *, date_diff('day', order_created_date, order_completion_date) AS d FROM f_order
      WHERE order_status = 'done' AND order_created_date IS NOT NULL AND order_completion_date IS NOT NULL)
GROUP BY 1, 2
"""

REPEAT_BUYERS_BY_CRAFTSMAN_SQL = f"""
WITH {REPORT_LINES_SQL},
p AS (SELECT craftsman_id, customer_id, count(DISTINCT report_period) AS months FROM lines GROUP BY 1, 2)
SELECT craftsman_id, count(*) AS n_customers, count(*) FILTER (WHERE months >= 2) AS n_repeat,
       CAST(count(*) FILTER (WHERE months >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM p GROUP BY craftsman_id
"""
