"""Audit of the warehouse against its sources, in both directions.

Each source order is followed through the steps of a load: does it give a record, are the record's
members known, is there a fact for them on that date. Facts that no order leads to come last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.keys import key_digest, with_id
from loomstar.plans.history import ORDER_TABLES
from loomstar.plans.stages import order_tables
from loomstar.plans.staging import CONFORM_EXTERNAL_SQL, CONFORM_NORMALIZED_SQL, CONFORM_PAIRED_SQL, CONFORM_WIDE_SQL
from loomstar.schemas import CRAFTSMAN_KEY, CUSTOMER_KEY, FACT_MATCH_KEY, PRODUCT_KEY
from loomstar.session import stored
from loomstar.sources.conform import tagged_records
from loomstar.sources.tables import Sources, Star

ORDER = ["source", "order_id"]


def traced_records(sources: Sources, star: Star) -> DataFrame:
    """(source, order_id, known, fact_id): for each record, whether all its members exist, and the facts they lead to.

    Digests stand for names and texts, so that these aren't moved or sorted.
    """
    lookups = [(star.d_craftsman, CRAFTSMAN_KEY, "craftsman_id"), (star.d_customer, CUSTOMER_KEY, "customer_id"),
               (star.d_product, PRODUCT_KEY, "product_id")]
    traced = tagged_records(sources).select(
        *ORDER, "order_created_date", *[key_digest(key).alias(f"_{member}") for _, key, member in lookups])
    for dimension, key, member in lookups:
        traced = with_id(traced, f"_{member}", dimension, key, member, "left")
    facts = star.f_order.select(*FACT_MATCH_KEY, F.col("order_id").alias("fact_id"))
    known = F.col("craftsman_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    return traced.join(facts, FACT_MATCH_KEY, "left").select(*ORDER, known.alias("known"), "fact_id").distinct()


def reconcile_source_orders(sources: Sources, star: Star) -> DataFrame:
    """Every source order with each of its facts or the reason why it has none, and every fact without an order."""
    traced = stored(traced_records(sources, star), "traced-records")
    loaded = traced.where("fact_id IS NOT NULL").select(*ORDER, "fact_id", F.lit("loaded").alias("outcome"))
    tables = order_tables(sources)
    orders = reduce(DataFrame.union, [
        tables[name].select(F.lit(source).alias("source"), "order_id") for source, name in ORDER_TABLES.items()]).distinct()
    furthest = traced.groupBy(*ORDER).agg(F.bool_or("known").alias("known"), F.count("fact_id").alias("_facts"))
    outcome = F.when(F.col("known").isNull(), "orphan").when(F.col("known"), "not_loaded").otherwise("unknown_member")
    missing = orders.join(furthest, ORDER, "left").where("_facts IS NULL OR _facts = 0").select(
        *ORDER, F.lit(None).cast("long").alias("fact_id"), outcome.alias("outcome"))
    unexplained = star.f_order.select(F.col("order_id").alias("fact_id")).join(loaded.select("fact_id"), "fact_id", "left_anti").select(
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("order_id"), "fact_id",
        F.lit("unexplained").alias("outcome"))
    return loaded.unionByName(missing).unionByName(unexplained).withColumnRenamed("order_id", "source_order_id")


# Reference SQL (DuckDB dialect) for the audit.

RECONCILE_SOURCE_ORDERS_SQL = f"""
WITH records AS (
    SELECT 's1' AS source, * FROM ({CONFORM_WIDE_SQL}) UNION ALL SELECT 's2', * FROM ({CONFORM_PAIRED_SQL})
    UNION ALL SELECT 's3', * FROM ({CONFORM_NORMALIZED_SQL}) UNION ALL SELECT 'ext', * FROM ({CONFORM_EXTERNAL_SQL})),
orders AS (
    SELECT 's1' AS source, order_id FROM s1_craft_market_wide UNION SELECT 's2', order_id FROM s2_orders_customers
    UNION SELECT 's3', order_id FROM s3_orders UNION SELECT 'ext', order_id FROM ext_products_orders),
members AS (
    SELECT r.source, r.order_id, r.order_created_date, k.craftsman_id, u.customer_id, p.product_id
    FROM records r JOIN d_craftsman k USING (craftsman_name, craftsman_email)
    JOIN d_customer u USING (customer_name, customer_email)
    JOIN d_product p USING (product_name, product_description, product_price)),
loaded AS (
    SELECT DISTINCT m.source, m.order_id, f.order_id AS fact_id
    FROM members m JOIN f_order f USING (craftsman_id, customer_id, product_id, order_created_date))
SELECT source, order_id AS source_order_id, fact_id, 'loaded' AS outcome FROM loaded
UNION ALL
SELECT source, order_id, NULL,
       CASE WHEN (source, order_id) NOT IN (SELECT (source, order_id) FROM records) THEN 'orphan'
            WHEN (source, order_id) NOT IN (SELECT (source, order_id) FROM members) THEN 'unknown_member'
            ELSE 'not_loaded' END
FROM orders WHERE (source, order_id) NOT IN (SELECT (source, order_id) FROM loaded)
UNION ALL
SELECT NULL, NULL, order_id, 'unexplained' FROM f_order WHERE order_id NOT IN (SELECT fact_id FROM loaded)
"""
