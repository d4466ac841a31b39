"""Checks on the sources and on the staged records, run before a load.

They answer whether a batch is fit to load: which orders the conforming joins
will drop, which orders arrive from several sources and whether the copies
agree, which people carry conflicting attributes, and how many raw rows break
each rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.scalars import all_not_null, count_where
from loomstar.schemas import KNOWN_STATUSES, RECORD_COLUMNS, STATUS_DONE
from loomstar.sources.tables import Sources

ORPHAN_COLUMNS = ["source", "order_id", "craftsman_id", "product_id", "customer_id", "missing"]


def orphan_source_orders(sources: Sources) -> DataFrame:
    """Order rows that the conforming joins drop, with the first missing parent."""
    s2 = sources.orders_customers
    pairs = sources.masters_products.select("product_id", "craftsman_id")
    s2_orphans = s2.join(pairs, ["product_id", "craftsman_id"], "left_anti") \
        .select(F.lit("s2").alias("source"), "order_id", "craftsman_id", "product_id", "customer_id",
                F.lit("catalogue").alias("missing"))

    s3 = sources.normalized_orders
    k = sources.normalized_craftsmen.select("craftsman_id").withColumn("_k", F.lit(True))
    u = sources.normalized_customers.select("customer_id").withColumn("_u", F.lit(True))
    s3_flagged = s3.join(k, "craftsman_id", "left").join(u, "customer_id", "left")
    s3_orphans = s3_flagged.where(F.col("_k").isNull() | F.col("_u").isNull()).select(
        F.lit("s3").alias("source"), "order_id", "craftsman_id", "product_id", "customer_id",
        F.when(F.col("_k").isNull(), F.lit("craftsman")).otherwise(F.lit("customer")).alias("missing"))

    ext = sources.external_orders
    ext_orphans = ext.join(sources.external_customers.select("customer_id"), "customer_id", "left_anti").select(
        F.lit("ext").alias("source"), "order_id", "craftsman_id", "product_id", "customer_id",
        F.lit("customer").alias("missing"))
    return s2_orphans.unionByName(s3_orphans).unionByName(ext_orphans)


def record_digest() -> Column:
    """SHA-256 over all columns of an order record: stands for the record where records are only compared."""
    return F.unhex(F.sha2(F.to_json(F.struct(*RECORD_COLUMNS)), 256))


def cross_source_copies(tagged: DataFrame) -> DataFrame:
    """Orders found in two or more sources: how many sources, how many distinct versions."""
    agg = tagged.select("order_id", "source", record_digest().alias("_record")).groupBy("order_id").agg(
        F.count_distinct("_record").alias("n_versions"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    ).where(F.size("sources") >= 2)
    return agg.select("order_id", F.size("sources").cast("bigint").alias("n_sources"), "n_versions", "sources",
                      (F.col("n_versions") == F.lit(1)).alias("identical"))


def member_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Natural keys (name, email) of customers or craftsmen carrying two or more attribute versions.

    Repeated ``records`` count once. Both kinds of member come from one pass, in which a digest stands for the
    columns that aren't theirs.
    """
    names = ["name", "email", "address", "birthday", "id"]
    members = [F.struct(F.lit(member).alias("member"), *[F.col(f"{member}_{name}").alias(name) for name in names])
               for member in ("customer", "craftsman")]
    own = [f"{member}_{name}" for member in ("customer", "craftsman") for name in names]
    distinct = records.select(record_digest().alias("_record"), *own).distinct()
    keyed = distinct.select(F.inline(F.array(*members))).where(all_not_null(["name", "email"]))
    return keyed.groupBy("member", "name", "email").agg(
        F.count_distinct(F.struct("address", "birthday")).alias("n_versions"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("id").alias("n_source_ids"),
    ).where(F.col("n_versions") >= 2)


VALIDATION_RULES = [
    "null_id", "unknown_status", "completion_before_creation", "done_without_completion",
    "completion_while_open", "null_price", "negative_price", "repeated_order_id",
]


def _rule_counts(table: DataFrame, source: str, priced: bool) -> DataFrame:
    status = F.col("order_status")
    created = F.col("order_created_date")
    completion = F.col("order_completion_date")
    ids = ["order_id", "craftsman_id", "product_id", "customer_id"]
    repeats = table.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select("order_id", F.lit(True).alias("_repeated"))
    flagged = table.join(repeats, "order_id", "left")
    counts = [
        count_where(~all_not_null(ids)).alias("null_id"),
        count_where(status.isNull() | ~status.isin(*KNOWN_STATUSES)).alias("unknown_status"),
        count_where(completion < created).alias("completion_before_creation"),
        count_where((status == F.lit(STATUS_DONE)) & completion.isNull()).alias("done_without_completion"),
        count_where(completion.isNotNull() & ~F.coalesce(status == F.lit(STATUS_DONE), F.lit(False)))
        .alias("completion_while_open"),
    ]
    if priced:
        counts += [count_where(F.col("product_price").isNull()).alias("null_price"),
                   count_where(F.col("product_price") < F.lit(0)).alias("negative_price")]
    counts.append(count_where(F.col("_repeated")).alias("repeated_order_id"))
    wide = flagged.agg(*counts)
    rules = [r for r in VALIDATION_RULES if priced or r not in ("null_price", "negative_price")]
    stacked = wide.unpivot([], rules, "rule", "n_rows")
    return stacked.select(F.lit(source).alias("source"), "rule", F.col("n_rows").cast("bigint").alias("n_rows"))


def validate_source_orders(sources: Sources) -> DataFrame:
    """Rule-break counts per raw order table, every rule listed even at zero."""
    parts = [
        _rule_counts(sources.wide, "s1_craft_market_wide", priced=True),
        _rule_counts(sources.orders_customers, "s2_orders_customers", priced=False),
        _rule_counts(sources.normalized_orders, "s3_orders", priced=True),
        _rule_counts(sources.external_orders, "ext_products_orders", priced=True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RECORD_SELECT_SQL = ", ".join(RECORD_COLUMNS)

CONFORM_WIDE_SQL = f"SELECT {RECORD_SELECT_SQL} FROM s1_craft_market_wide"

CONFORM_PAIRED_SQL = """
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
       c.product_id, c.product_name, c.product_description, c.product_type, c.product_price,
       o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
FROM s2_orders_customers o
JOIN s2_masters_products c ON c.product_id = o.product_id AND c.craftsman_id = o.craftsman_id
"""

CONFORM_NORMALIZED_SQL = """
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       k.craftsman_id, k.craftsman_name, k.craftsman_address, k.craftsman_birthday, k.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM s3_orders o
JOIN s3_craftsmans k ON k.craftsman_id = o.craftsman_id
JOIN s3_customers u ON u.customer_id = o.customer_id
"""

CONFORM_EXTERNAL_SQL = """
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM ext_products_orders o
JOIN ext_customers u ON u.customer_id = o.customer_id
"""

STAGED_RECORDS_SQL = f"""
staged AS (
    {CONFORM_WIDE_SQL}
    UNION {CONFORM_PAIRED_SQL}
    UNION {CONFORM_NORMALIZED_SQL}
    UNION {CONFORM_EXTERNAL_SQL}
)"""

STAGE_SOURCE_ORDERS_SQL = f"WITH {STAGED_RECORDS_SQL} SELECT * FROM staged"

ORPHAN_SOURCE_ORDERS_SQL = """
SELECT 's2' AS source, order_id, craftsman_id, product_id, customer_id, 'catalogue' AS missing
FROM s2_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM s2_masters_products c
                  WHERE c.product_id = o.product_id AND c.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 's3', order_id, craftsman_id, product_id, customer_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM s3_craftsmans k WHERE k.craftsman_id = o.craftsman_id)
            THEN 'craftsman' ELSE 'customer' END
FROM s3_orders o
WHERE NOT EXISTS (SELECT 1 FROM s3_craftsmans k WHERE k.craftsman_id = o.craftsman_id)
   OR NOT EXISTS (SELECT 1 FROM s3_customers u WHERE u.customer_id = o.customer_id)
UNION ALL
SELECT 'ext', order_id, craftsman_id, product_id, customer_id, 'customer'
FROM ext_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM ext_customers u WHERE u.customer_id = o.customer_id)
"""

CROSS_SOURCE_COPIES_SQL = f"""
WITH tagged AS (
    SELECT 's1' AS source, * FROM ({CONFORM_WIDE_SQL})
    UNION ALL SELECT 's2', * FROM ({CONFORM_PAIRED_SQL})
    UNION ALL SELECT 's3', * FROM ({CONFORM_NORMALIZED_SQL})
    UNION ALL SELECT 'ext', * FROM ({CONFORM_EXTERNAL_SQL})
),
v AS (SELECT order_id, count(*) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (source) FROM tagged) GROUP BY 1),
s AS (SELECT order_id, count(DISTINCT source) AS n_sources, list_sort(list(DISTINCT source)) AS sources
      FROM tagged GROUP BY 1)
SELECT s.order_id, s.n_sources, v.n_versions, s.sources, v.n_versions = 1 AS identical
FROM s JOIN v USING (order_id) WHERE s.n_sources >= 2
"""

MEMBER_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH {STAGED_RECORDS_SQL}
SELECT 'customer' AS member, customer_name AS name, customer_email AS email,
       count(DISTINCT (customer_address, customer_birthday)) AS n_versions, count(*) AS n_records,
       count(DISTINCT customer_id) AS n_source_ids
FROM staged WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
GROUP BY 2, 3 HAVING count(DISTINCT (customer_address, customer_birthday)) >= 2
UNION ALL
SELECT 'craftsman', craftsman_name, craftsman_email,
       count(DISTINCT (craftsman_address, craftsman_birthday)), count(*), count(DISTINCT craftsman_id)
FROM staged WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
GROUP BY 2, 3 HAVING count(DISTINCT (craftsman_address, craftsman_birthday)) >= 2
"""


def _validation_sql(table: str, priced: bool) -> str:
    price_rules = """
        UNION ALL SELECT 'null_price', count(*) FILTER (WHERE product_price IS NULL) FROM t
        UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE product_price < 0) FROM t""" if priced else ""
    return f"""
    SELECT '{table}' AS source, rule, CAST(n_rows AS BIGINT) AS n_rows FROM (
        WITH t AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS _n FROM {table})
        SELECT 'null_id' AS rule, count(*) FILTER (WHERE order_id IS NULL OR craftsman_id IS NULL
               OR product_id IS NULL OR customer_id IS NULL) AS n_rows FROM t
        UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN
               ('created', 'in progress', 'delivery', 'done', 'cancelled')) FROM t
        UNION ALL SELECT 'completion_before_creation',
               count(*) FILTER (WHERE order_completion_date < order_created_date) FROM t
        UNION ALL SELECT 'done_without_completion',
               count(*) FILTER (WHERE order_status = 'done' AND order_completion_date IS NULL) FROM t
        UNION ALL SELECT 'completion_while_open', count(*) FILTER (WHERE order_completion_date IS NOT NULL
               AND order_status IS DISTINCT FROM 'done') FROM t
        {price_rules}
        UNION ALL SELECT 'repeated_order_id', count(*) FILTER (WHERE _n > 1 AND order_id IS NOT NULL) FROM t)"""


VALIDATE_SOURCE_ORDERS_SQL = " UNION ALL ".join([
    _validation_sql("s1_craft_market_wide", True),
    _validation_sql("s2_orders_customers", False),
    _validation_sql("s3_orders", True),
    _validation_sql("ext_products_orders", True),
])
