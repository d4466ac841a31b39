"""The monthly per-customer report and its building blocks.

Rules shared by every report-shaped output:

* lines are facts that reach all three dimensions;
* spend is the gross sum of non-NULL prices, the platform fee 10% of it, and the
  average the sum over the number of priced lines, each rounded half up to cents
  exactly once;
* the completion time is the exact interpolated median of whole days from
  creation to completion over lines that have both dates, any status;
* status counts match exactly (case matters) and "not done" counts every
  non-NULL status other than done;
* the top category and craftsman are the values with most lines, ties going to
  the smallest value, NULL only when it wins outright.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions.scalars import PLATFORM_FEE_RATE, stamp_literal
from loomstar.operators.aggregates import report_measures, spend_measures, top_per_group
from loomstar.operators.keys import assign_dense_ids
from loomstar.operators.star import all_stamps_at_most, customer_rows, of_known_customers, priced_facts
from loomstar.schemas import REPORT_COLUMNS
from loomstar.sources.tables import Star

MONTH_KEY = ["customer_id", "report_period"]


def report_rows(lines: DataFrame, customers: DataFrame, rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    """Report rows without ids from priced lines and the customer rows to attach.

    Aggregation happens before the customer join, so the join sees one row per
    customer and month instead of one per line.
    """
    measures = report_measures(lines, MONTH_KEY, rate)
    joined = measures.join(customers, "customer_id", "inner")
    return joined.select(*[c for c in REPORT_COLUMNS if c != "id"])


def with_report_ids(rows: DataFrame, base: int = 0) -> DataFrame:
    """Number report rows densely by (report_period, customer_id), starting after ``base``."""
    return assign_dense_ids(rows, ["report_period", "customer_id"], "id", base).select(*REPORT_COLUMNS)


def monthly_customer_report(star: Star, rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    """The whole report from the whole star, ids 1..n in (report_period, customer_id) order."""
    rows = report_rows(priced_facts(star), customer_rows(star), rate)
    return with_report_ids(rows)


def report_as_of(star: Star, watermark) -> DataFrame:
    """The report as it stood at ``watermark``: only lines whose four stamps are all at most it."""
    wm = stamp_literal(watermark)
    facts = priced_facts(star, with_stamps=True).join(customer_rows(star, with_stamp=True).select(
        "customer_id", "customer_load_dttm"), "customer_id", "inner")
    old_lines = facts.where(all_stamps_at_most(wm))
    return with_report_ids(report_rows(old_lines, customer_rows(star)))


def customer_monthly_measures(star: Star, rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    known = of_known_customers(spend_measures(priced_facts(star), MONTH_KEY, rate), star)
    return known.select(*MONTH_KEY, "customer_money_spend", "platform_money", "count_order", "avg_price_order")


def median_completion_days(star: Star) -> DataFrame:
    medians = priced_facts(star).groupBy(*MONTH_KEY).agg(
        F.percentile("diff_days", F.lit(0.5)).cast("decimal(10,1)").alias("median_time_order_completed"),
        F.count("diff_days").alias("n_completed"),
    )
    return of_known_customers(medians, star)


def status_counts(star: Star) -> DataFrame:
    from loomstar.operators.aggregates import status_aggregates

    lines = priced_facts(star)
    counts = lines.groupBy(*MONTH_KEY).agg(*status_aggregates())
    return counts.join(customer_rows(star).select("customer_id"), "customer_id", "inner").select(
        *MONTH_KEY, "count_order_created", "count_order_in_progress", "count_order_delivery",
        "count_order_done", "count_order_not_done",
    )


def _grouped_counts(star: Star, value_col: str) -> DataFrame:
    lines = priced_facts(star)
    counts = lines.groupBy(*MONTH_KEY, value_col).agg(F.count(F.lit(1)).alias("n_orders"))
    return counts.join(customer_rows(star).select("customer_id"), "customer_id", "inner").select(
        *MONTH_KEY, value_col, "n_orders"
    )


def category_counts(star: Star) -> DataFrame:
    """Lines per customer, month and product type (NULL type is its own group)."""
    return _grouped_counts(star, "product_type")


def craftsman_counts(star: Star) -> DataFrame:
    """Lines per customer, month and warehouse craftsman id."""
    return _grouped_counts(star, "craftsman_id")


def top_category_monthly(star: Star) -> DataFrame:
    return top_per_group(category_counts(star), MONTH_KEY, "product_type", top_name="top_product_category")


def top_craftsman_monthly(star: Star) -> DataFrame:
    return top_per_group(craftsman_counts(star), MONTH_KEY, "craftsman_id", top_name="top_craftsman")


def customer_lifetime_report(star: Star, rate: Decimal = PLATFORM_FEE_RATE) -> DataFrame:
    """The report's measures per customer over all months, popularity counted across months."""
    lines = priced_facts(star)
    measures = report_measures(lines, ["customer_id"], rate)
    periods = lines.groupBy("customer_id").agg(
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count_distinct("report_period").alias("n_periods"),
    )
    cols = [c for c in REPORT_COLUMNS if c not in ("id", "report_period")]
    return (
        measures.join(periods, "customer_id")
        .join(customer_rows(star), "customer_id", "inner")
        .select(*cols, "first_period", "last_period", "n_periods")
    )


# Reference SQL (DuckDB dialect) stating what the report queries return, over
# tables registered under their own names. Money is rounded half up in integer
# cents: sign(s) * ((2|s| + n) // 2n) is the half-up quotient of s cents over n.

STAR_LINES_SQL = """
lines AS (
    SELECT f.order_id, f.customer_id, c.customer_name, c.customer_address, c.customer_birthday,
           c.customer_email, f.craftsman_id, f.product_id, p.product_price, p.product_type,
           f.order_status,
           CAST(date_diff('day', f.order_created_date, f.order_completion_date) AS INTEGER) AS diff_days,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           f.load_dttm AS order_load_dttm, c.load_dttm AS customer_load_dttm,
           k.load_dttm AS craftsman_load_dttm, p.load_dttm AS product_load_dttm
    FROM f_order f
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_product p ON p.product_id = f.product_id
)"""


def report_measures_sql(keys: str, lines: str = "lines") -> str:
    """DuckDB CTE body with the report measures per ``keys`` over ``lines``."""
    return f"""
    SELECT {keys},
           CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money_spend,
           CAST(CAST(sum(product_price) AS DECIMAL(38,2)) * 0.1 AS DECIMAL(15,2)) AS platform_money,
           count(order_id) AS count_order,
           CASE WHEN count(product_price) > 0 THEN CAST(
               sign(sum(CAST(product_price * 100 AS HUGEINT)))
               * ((2 * abs(sum(CAST(product_price * 100 AS HUGEINT))) + count(product_price))
                  // (2 * count(product_price))) / 100.0 AS DECIMAL(15,2)) END AS avg_price_order,
           CAST(quantile_cont(diff_days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
    FROM {lines} GROUP BY {keys}"""


def top_value_sql(keys: str, value: str, lines: str = "lines") -> str:
    """DuckDB CTE body: the most frequent ``value`` per ``keys``, ties to the smallest, NULL last."""
    return f"""
    SELECT {keys}, {value} AS top_value FROM (
        SELECT {keys}, {value},
               row_number() OVER (PARTITION BY {keys}
                                  ORDER BY count(*) DESC, {value} ASC NULLS LAST) AS rn
        FROM {lines} GROUP BY {keys}, {value}) WHERE rn = 1"""


MONTHLY_CUSTOMER_REPORT_SQL = f"""
WITH {STAR_LINES_SQL},
m AS ({report_measures_sql("customer_id, report_period")}),
tc AS ({top_value_sql("customer_id, report_period", "product_type")}),
tk AS ({top_value_sql("customer_id, report_period", "craftsman_id")}),
c AS (SELECT DISTINCT customer_id, customer_name, customer_address, customer_birthday, customer_email FROM lines)
SELECT CAST(row_number() OVER (ORDER BY m.report_period, m.customer_id) AS BIGINT) AS id,
       m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       m.customer_money_spend, m.platform_money, m.count_order, m.avg_price_order,
       m.median_time_order_completed, tc.top_value AS top_product_category, tk.top_value AS top_craftsman,
       m.count_order_created, m.count_order_in_progress, m.count_order_delivery, m.count_order_done,
       m.count_order_not_done, m.report_period
FROM m
JOIN c ON c.customer_id = m.customer_id
JOIN tc ON tc.customer_id = m.customer_id AND tc.report_period = m.report_period
JOIN tk ON tk.customer_id = m.customer_id AND tk.report_period = m.report_period
"""


STAR_ORDER_LINES_SQL = f"""
WITH {STAR_LINES_SQL}
SELECT order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
       craftsman_id, product_id, product_price, product_type, order_status, diff_days, report_period,
       order_load_dttm, customer_load_dttm, craftsman_load_dttm, product_load_dttm
FROM lines
"""

CUSTOMER_MONTHLY_MEASURES_SQL = f"""
WITH {STAR_LINES_SQL}, m AS ({report_measures_sql("customer_id, report_period")})
SELECT customer_id, report_period, customer_money_spend, platform_money, count_order, avg_price_order FROM m
"""

MEDIAN_COMPLETION_DAYS_SQL = f"""
WITH {STAR_LINES_SQL}
SELECT customer_id, report_period,
       CAST(quantile_cont(diff_days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
       count(diff_days) AS n_completed
FROM lines GROUP BY customer_id, report_period
"""

STATUS_COUNTS_SQL = f"""
WITH {STAR_LINES_SQL}, m AS ({report_measures_sql("customer_id, report_period")})
SELECT customer_id, report_period, count_order_created, count_order_in_progress, count_order_delivery,
       count_order_done, count_order_not_done FROM m
"""

CATEGORY_COUNTS_SQL = f"""
WITH {STAR_LINES_SQL}
SELECT customer_id, report_period, product_type, count(*) AS n_orders FROM lines GROUP BY 1, 2, 3
"""

CRAFTSMAN_COUNTS_SQL = f"""
WITH {STAR_LINES_SQL}
SELECT customer_id, report_period, craftsman_id, count(*) AS n_orders FROM lines GROUP BY 1, 2, 3
"""


def top_monthly_sql(value: str, name: str) -> str:
    return f"""
WITH {STAR_LINES_SQL},
c AS (SELECT customer_id, report_period, {value}, count(*) AS n FROM lines GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, report_period
                                   ORDER BY n DESC, {value} ASC NULLS LAST) AS rn,
             max(n) OVER (PARTITION BY customer_id, report_period) AS mx
      FROM c)
SELECT r.customer_id, r.report_period, r.{value} AS {name}, r.n AS top_count,
       (SELECT count(*) FROM c c2 WHERE c2.customer_id = r.customer_id
            AND c2.report_period = r.report_period AND c2.n = r.mx) > 1 AS tied
FROM r WHERE rn = 1
"""


TOP_CATEGORY_MONTHLY_SQL = top_monthly_sql("product_type", "top_product_category")
TOP_CRAFTSMAN_MONTHLY_SQL = top_monthly_sql("craftsman_id", "top_craftsman")

CUSTOMER_LIFETIME_REPORT_SQL = f"""
WITH {STAR_LINES_SQL},
m AS ({report_measures_sql("customer_id")}),
tc AS ({top_value_sql("customer_id", "product_type")}),
tk AS ({top_value_sql("customer_id", "craftsman_id")}),
p AS (SELECT customer_id, min(report_period) AS first_period, max(report_period) AS last_period,
             count(DISTINCT report_period) AS n_periods FROM lines GROUP BY 1),
c AS (SELECT DISTINCT customer_id, customer_name, customer_address, customer_birthday, customer_email FROM lines)
SELECT m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       m.customer_money_spend, m.platform_money, m.count_order, m.avg_price_order,
       m.median_time_order_completed, tc.top_value AS top_product_category, tk.top_value AS top_craftsman,
       m.count_order_created, m.count_order_in_progress, m.count_order_delivery, m.count_order_done,
       m.count_order_not_done, p.first_period, p.last_period, p.n_periods
FROM m JOIN c USING (customer_id) JOIN tc USING (customer_id) JOIN tk USING (customer_id) JOIN p USING (customer_id)
"""


def report_rows_sql(lines: str) -> str:
    """DuckDB query body: report rows without ids over the CTE named ``lines``."""
    return f"""
    SELECT m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
           m.customer_money_spend, m.platform_money, m.count_order, m.avg_price_order,
           m.median_time_order_completed, tc.top_value AS top_product_category, tk.top_value AS top_craftsman,
           m.count_order_created, m.count_order_in_progress, m.count_order_delivery, m.count_order_done,
           m.count_order_not_done, m.report_period
    FROM ({report_measures_sql("customer_id, report_period", lines)}) m
    JOIN (SELECT DISTINCT customer_id, customer_name, customer_address, customer_birthday, customer_email
          FROM {lines}) c ON c.customer_id = m.customer_id
    JOIN ({top_value_sql("customer_id, report_period", "product_type", lines)}) tc
         ON tc.customer_id = m.customer_id AND tc.report_period = m.report_period
    JOIN ({top_value_sql("customer_id, report_period", "craftsman_id", lines)}) tk
         ON tk.customer_id = m.customer_id AND tk.report_period = m.report_period"""


NOT_NULL_REPORT_SQL = """customer_name IS NOT NULL AND customer_address IS NOT NULL
    AND customer_birthday IS NOT NULL AND customer_email IS NOT NULL AND customer_money_spend IS NOT NULL
    AND platform_money IS NOT NULL AND avg_price_order IS NOT NULL AND top_product_category IS NOT NULL"""
