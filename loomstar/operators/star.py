"""Denormalising the order facts through the star's dimensions.

Joins are inner equi-joins on surrogate ids, so a fact whose customer, craftsman
or product row is missing drops out, exactly as the report expects. No side is
forced into a broadcast: the dimensions grow with the data, so Spark's planner
chooses a broadcast only while a side's measured size is under the session's
broadcast threshold (and adaptive execution re-checks it at run time), and falls
back to a sort-merge join with skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions.scalars import days_between, month_label
from loomstar.sources.tables import Star

STAMP_COLUMNS = ["order_load_dttm", "customer_load_dttm", "craftsman_load_dttm", "product_load_dttm"]
STAMP_SOURCES = ["order", "customer", "craftsman", "product"]

LINE_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
    "craftsman_id", "product_id", "product_price", "product_type", "order_status", "diff_days",
    "report_period", *STAMP_COLUMNS,
]


def with_line_measures(facts: DataFrame) -> DataFrame:
    """Add completion time in days and the report month of each fact."""
    return facts.withColumn(
        "diff_days", days_between("order_completion_date", "order_created_date")
    ).withColumn("report_period", month_label("order_created_date"))


def priced_facts(star: Star, with_stamps: bool = False) -> DataFrame:
    """Facts checked against the craftsman dimension and joined to their product (price, type).

    The craftsman comes first: lines that are then grouped by craftsman would otherwise stay where that join put
    them, with the largest workshop whole in one task. From the product join they are pre-aggregated and moved on.
    The customer dimension is left out on purpose: report-style aggregations
    group by customer first and attach the customer row afterwards, so the
    largest customer's lines never have to meet in one task before being
    partially aggregated.
    """
    f = star.f_order
    product = star.d_product.select("product_id", "product_price", "product_type",
                                    F.col("load_dttm").alias("product_load_dttm"))
    craftsman = star.d_craftsman.select("craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm"))
    facts = f.withColumnRenamed("load_dttm", "order_load_dttm")
    joined = facts.join(craftsman, "craftsman_id", "inner").join(product, "product_id", "inner")
    joined = with_line_measures(joined)
    if not with_stamps:
        joined = joined.drop("order_load_dttm", "product_load_dttm", "craftsman_load_dttm")
    return joined


def customer_rows(star: Star, with_stamp: bool = False) -> DataFrame:
    cols = ["customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"]
    if with_stamp:
        return star.d_customer.select(*cols, F.col("load_dttm").alias("customer_load_dttm"))
    return star.d_customer.select(*cols)


def of_known_customers(rows: DataFrame, star: Star) -> DataFrame:
    """Rows whose customer exists. Meant for rows already grouped by customer: raw lines of one buyer would meet here."""
    return rows.join(star.d_customer.select("customer_id"), "customer_id", "left_semi")


def star_order_lines(star: Star) -> DataFrame:
    """One row per fact that reaches all three dimensions, with duration, month and the four stamps."""
    lines = priced_facts(star, with_stamps=True).join(customer_rows(star, with_stamp=True), "customer_id", "inner")
    return lines.select(*LINE_COLUMNS)


def changed_by(watermark_col) -> "F.Column":
    """Names of the stamps strictly after the watermark, in fixed order."""
    parts = [F.when(F.col(c) > watermark_col, F.lit(name)) for c, name in zip(STAMP_COLUMNS, STAMP_SOURCES)]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def any_stamp_after(watermark_col) -> "F.Column":
    cond = F.lit(False)
    for c in STAMP_COLUMNS:
        cond = cond | F.coalesce(F.col(c) > watermark_col, F.lit(False))
    return cond


def all_stamps_at_most(watermark_col) -> "F.Column":
    """True when no stamp is after the watermark (a NULL stamp never counts as after)."""
    return ~any_stamp_after(watermark_col)
