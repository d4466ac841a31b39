"""Repair of the star: dimension rows that share a natural key become one member.

A repeated key makes the key lookup of the next load fan out. The row with the
smallest id stays, facts move to it, and moved facts get the repair's stamp, so the
next refresh rebuilds the reports of the customers who gained orders. A second
repair finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.functions.scalars import all_not_null, stamp_literal
from loomstar.schemas import CRAFTSMAN_KEY, CUSTOMER_KEY, PRODUCT_KEY, REPORT_SCHEMA
from loomstar.session import stored
from loomstar.sources.tables import Star, read_star, scan_table, table_path, write_star, write_table


def repeated_members(dimension: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """(``id_col``, ``_stays``): rows whose complete natural key a row with a smaller id has, and that id."""
    first = dimension.where(all_not_null(keys)).groupBy(*keys).agg(
        F.min(id_col).alias("_stays"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    repeats = dimension.select(id_col, *keys).join(first, keys).where(F.col(id_col) != F.col("_stays"))
    return stored(repeats.select(id_col, "_stays"), "repeated-members")


def merge_duplicate_members(spark: SparkSession, star: Star, load_ts, out_dir: str,
                            report_path: str | None = None) -> Star:
    """Write the repaired star to ``out_dir``, and beside it the report without the customers that are gone."""
    customers = repeated_members(star.d_customer, CUSTOMER_KEY, "customer_id")
    craftsmen = repeated_members(star.d_craftsman, CRAFTSMAN_KEY, "craftsman_id")
    products = repeated_members(star.d_product, PRODUCT_KEY, "product_id")
    facts = star.f_order.withColumn("_moved", F.lit(False))
    for repeats, id_col in ((customers, "customer_id"), (craftsmen, "craftsman_id"), (products, "product_id")):
        facts = (facts.join(repeats, id_col, "left")
                 .withColumn("_moved", F.col("_moved") | F.col("_stays").isNotNull())
                 .withColumn(id_col, F.coalesce("_stays", id_col)).drop("_stays"))
    stamp = F.when(F.col("_moved"), stamp_literal(load_ts)).otherwise(F.col("load_dttm"))
    write_star(Star(facts.withColumn("load_dttm", stamp).select(*star.f_order.columns),
                    star.d_customer.join(customers, "customer_id", "left_anti"),
                    star.d_craftsman.join(craftsmen, "craftsman_id", "left_anti"),
                    star.d_product.join(products, "product_id", "left_anti")), out_dir)
    if report_path:
        report = scan_table(spark, report_path, REPORT_SCHEMA)
        write_table(report.join(customers, "customer_id", "left_anti").select(*report.columns),
                    table_path(out_dir, "customers_report_datamart"))
    return read_star(spark, out_dir)


# Reference SQL (DuckDB dialect) for the facts after a repair at 2025-01-06 03:00.

MERGE_DUPLICATE_MEMBERS_SQL = """
WITH c AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, customer_email) AS stays
           FROM d_customer WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL),
k AS (SELECT craftsman_id, min(craftsman_id) OVER (PARTITION BY craftsman_name, craftsman_email) AS stays
      FROM d_craftsman WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL),
p AS (SELECT product_id, min(product_id) OVER (PARTITION BY product_name, product_description, product_price) AS stays
      FROM d_product
      WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL),
moved AS (
    SELECT f.*, coalesce(p.stays, f.product_id) AS new_product, coalesce(k.stays, f.craftsman_id) AS new_craftsman,
           coalesce(c.stays, f.customer_id) AS new_customer
    FROM f_order f LEFT JOIN c USING (customer_id) LEFT JOIN k USING (craftsman_id) LEFT JOIN p USING (product_id))
SELECT order_id, new_product AS product_id, new_craftsman AS craftsman_id, new_customer AS customer_id,
       order_created_date, order_completion_date, order_status,
       CASE WHEN (new_product, new_craftsman, new_customer) IS DISTINCT FROM (product_id, craftsman_id, customer_id)
            THEN TIMESTAMP '2025-01-06 03:00:00' ELSE load_dttm END AS load_dttm
FROM moved
"""
