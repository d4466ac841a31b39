"""The warehouse load: staged records to the star schema.

Steps, each a DataFrame function:

1. ``candidate_*``: one version per dimension natural key among the staged
   records. The winner is the version on the record with the latest creation
   date, then the largest source order id, then the largest attribute values;
   NULLs lose. Records carrying a losing version, or a NULL key part, are
   returned as rejects instead of being silently dropped.
2. ``upsert_*``: MERGE the candidates into each dimension (``merge_upsert``).
3. ``resolved_facts``: swap source ids for warehouse ids by natural-key lookup
   in the upserted dimensions.
4. ``kept_facts`` / ``upsert_orders``: one staged fact per match key (latest
   completion, NULLs last, then largest source order id, then largest status),
   merged into the fact table.

``run_load`` strings them together and writes every table to a new location:
the staged records first (they are read by every later step), the three
dimensions next, the facts after them, and the rejects and merge counts beside.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.functions.scalars import all_not_null, any_differs, any_null, differs
from loomstar.operators.keys import assign_dense_ids, key_digest, key_hashes, max_id, maybe_among, with_id
from loomstar.operators.merge import ACTION, INSERT, UNCHANGED, UNTOUCHED, UPDATE, merge_upsert
from loomstar.plans.staging import orphan_source_orders
from loomstar.schemas import (
    CRAFTSMAN_KEY, CUSTOMER_KEY, FACT_MATCH_KEY, ORDER_RECORD, PRODUCT_KEY, RECORD_COLUMNS, STAR_SCHEMAS,
)
from loomstar.session import stored
from loomstar.sources.conform import stage_source_orders
from loomstar.sources.tables import Sources, Star, scan_table, table_path

REJECT_COLUMNS = ["target", "reason", *RECORD_COLUMNS]
FACT_RECORD_KEY = CRAFTSMAN_KEY + CUSTOMER_KEY + PRODUCT_KEY + ["order_created_date"]
RECORD_RANK = ["order_created_date", "order_id"]


# --- candidates ------------------------------------------------------------------------------

def record_rank() -> Column:
    """One number that orders records like the columns of ``RECORD_RANK``, NULLs lowest.

    The largest number of each version is found by hashing; the largest struct would need all records sorted.
    """
    day = F.coalesce(F.unix_date("order_created_date") + F.lit(10_000_000), F.lit(0)).cast("decimal(8,0)")
    order_id = F.coalesce(F.col("order_id").cast("decimal(19,0)") + F.lit(Decimal(2**63 + 1)), F.lit(Decimal(0)))
    return day * F.lit(Decimal(10**20)) + order_id


def _member_candidates(staged: DataFrame, member: str) -> DataFrame:
    name, email = f"{member}_name", f"{member}_email"
    address, birthday = f"{member}_address", f"{member}_birthday"
    keyed = staged.where(all_not_null([name, email]))
    versions = keyed.groupBy(name, email, address, birthday).agg(F.max(record_rank()).alias("_rank"))
    best = versions.groupBy(name, email).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct("_rank", address, birthday)).alias("_b"),
    )
    return best.select(name, email, F.col(f"_b.{address}").alias(address),
                       F.col(f"_b.{birthday}").alias(birthday), "n_versions")


def candidate_customers(staged: DataFrame) -> DataFrame:
    return _member_candidates(staged, "customer")


def candidate_craftsmen(staged: DataFrame) -> DataFrame:
    return _member_candidates(staged, "craftsman")


def candidate_products(staged: DataFrame) -> DataFrame:
    """One type per (name, description, price); a new price makes a new product."""
    keyed = staged.where(all_not_null(PRODUCT_KEY))
    versions = keyed.groupBy(*PRODUCT_KEY, "product_type").agg(F.max(record_rank()).alias("_rank"))
    best = versions.groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct("_rank", "product_type")).alias("_b"),
    )
    return best.select(*PRODUCT_KEY, F.col("_b.product_type").alias("product_type"), "n_versions")


# --- dimension upserts ----------------------------------------------------------------------

def upsert_customers(d_customer: DataFrame, candidates: DataFrame, load_ts, touch_unchanged: bool = False):
    """d_customer after the merge, with an ``_action`` column."""
    return merge_upsert(d_customer, candidates, CUSTOMER_KEY, ["customer_address", "customer_birthday"],
                        "customer_id", load_ts, touch_unchanged)


def upsert_craftsmen(d_craftsman: DataFrame, candidates: DataFrame, load_ts, touch_unchanged: bool = False):
    return merge_upsert(d_craftsman, candidates, CRAFTSMAN_KEY, ["craftsman_address", "craftsman_birthday"],
                        "craftsman_id", load_ts, touch_unchanged)


def upsert_products(d_product: DataFrame, candidates: DataFrame, load_ts, touch_unchanged: bool = False):
    return merge_upsert(d_product, candidates, PRODUCT_KEY, ["product_type"], "product_id", load_ts,
                        touch_unchanged)


def new_members(candidates: DataFrame, dimension: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Candidates whose natural key no dimension row has, numbered above the largest existing id."""
    fresh = candidates.select(*keys).join(dimension.select(*keys), keys, "left_anti")
    return assign_dense_ids(fresh, keys, id_col, base=max_id(dimension, id_col)).select(*keys, id_col)


def attribute_changes(candidates: DataFrame, dimension: DataFrame, keys: list[str], id_col: str,
                      attrs: list[str]) -> DataFrame:
    """Existing members whose attributes the next merge would overwrite, old and new side by side."""
    d = dimension.select(id_col, *keys, *[F.col(a).alias(f"_old_{a}") for a in attrs])
    c = candidates.select(*keys, *[F.col(a).alias(f"_new_{a}") for a in attrs])
    joined = d.join(c, keys, "inner")
    changed = F.lit(False)
    for a in attrs:
        changed = changed | differs(f"_old_{a}", f"_new_{a}")
    return joined.where(changed)


# --- key resolution and facts ---------------------------------------------------------------

def resolve_records(staged: DataFrame, d_craftsman: DataFrame, d_customer: DataFrame,
                    d_product: DataFrame) -> DataFrame:
    """Staged records with the warehouse ids of their craftsman, customer and product (exact keys)."""
    k = d_craftsman.select(*CRAFTSMAN_KEY, F.col("craftsman_id").alias("w_craftsman_id"))
    u = d_customer.select(*CUSTOMER_KEY, F.col("customer_id").alias("w_customer_id"))
    p = d_product.select(*PRODUCT_KEY, F.col("product_id").alias("w_product_id"))
    return staged.join(k, CRAFTSMAN_KEY, "inner").join(u, CUSTOMER_KEY, "inner").join(p, PRODUCT_KEY, "inner")


def staged_facts(resolved: DataFrame) -> DataFrame:
    """Fact-shaped rows of resolved records; the source order id is kept for ranking."""
    return resolved.select(
        F.col("w_product_id").alias("product_id"), F.col("w_craftsman_id").alias("craftsman_id"),
        F.col("w_customer_id").alias("customer_id"), "order_created_date", "order_completion_date",
        "order_status", F.col("order_id").alias("source_order_id"),
    )


def resolved_facts(staged: DataFrame, d_craftsman: DataFrame, d_customer: DataFrame, d_product: DataFrame,
                   also: tuple[str, ...] = ()) -> DataFrame:
    """``staged_facts`` of ``resolve_records``, found by digests of the keys, so that no names or texts are moved.

    Columns in ``also`` are kept.
    """
    lookups = [(d_craftsman, CRAFTSMAN_KEY, "craftsman_id"), (d_product, PRODUCT_KEY, "product_id"),
               (d_customer, CUSTOMER_KEY, "customer_id")]
    facts = staged.select("order_created_date", "order_completion_date", "order_status", F.col("order_id").alias("source_order_id"), *also,
                          *[key_digest(key).alias(f"_{id_col}") for _, key, id_col in lookups])
    for dimension, key, id_col in lookups:
        facts = with_id(facts, f"_{id_col}", dimension, key, id_col)
    return facts.select("product_id", "craftsman_id", "customer_id", "order_created_date", "order_completion_date",
                        "order_status", "source_order_id", *also)


FACT_RANK = ["order_completion_date", "source_order_id", "order_status"]


def kept_facts(facts: DataFrame) -> DataFrame:
    """One staged fact per match key, and how many had the key; facts without a creation date never compete."""
    dated = facts.where(F.col("order_created_date").isNotNull())
    best = dated.groupBy(*FACT_MATCH_KEY).agg(F.max(F.struct(*FACT_RANK)).alias("_best"), F.count(F.lit(1)).alias("n_staged"))
    return best.select(*FACT_MATCH_KEY, "_best.*", "n_staged")


def upsert_orders(f_order: DataFrame, kept: DataFrame, load_ts, touch_unchanged: bool = False):
    """f_order after the merge, with an ``_action`` column."""
    return merge_upsert(f_order, kept.select(*FACT_MATCH_KEY, "order_completion_date", "order_status"),
                        FACT_MATCH_KEY, ["order_completion_date", "order_status"], "order_id", load_ts,
                        touch_unchanged)


def status_changes(f_order: DataFrame, kept: DataFrame) -> DataFrame:
    """Existing facts whose status or completion the next merge would change."""
    f = f_order.select("order_id", *FACT_MATCH_KEY, F.col("order_status").alias("old_status"),
                       F.col("order_completion_date").alias("old_completion_date"))
    k = kept.select(*FACT_MATCH_KEY, F.col("order_status").alias("new_status"),
                    F.col("order_completion_date").alias("new_completion_date"))
    joined = f.join(k, FACT_MATCH_KEY, "inner")
    return joined.where(differs("old_status", "new_status") | differs("old_completion_date", "new_completion_date")) \
        .select("order_id", "old_status", "new_status", "old_completion_date", "new_completion_date")


# --- rejects --------------------------------------------------------------------------------

def _as_rejects(records: DataFrame, target: str, reason: str) -> DataFrame:
    return records.select(F.lit(target).alias("target"), F.lit(reason).alias("reason"), *RECORD_COLUMNS)


def _key_rejects(staged: DataFrame, candidates: DataFrame, key: list[str], attrs: list[str], target: str) -> DataFrame:
    null_key = _as_rejects(staged.where(any_null(key)), target, "null_key")
    contested = "n_versions" in candidates.columns
    if contested:
        # Only a key with several versions can refuse a record.
        candidates = candidates.where("n_versions > 1")
    winners = candidates.select(*key, *[F.col(a).alias(f"_w_{a}") for a in attrs])
    changed = any_differs([(a, f"_w_{a}") for a in attrs])
    if contested:
        # Most records of such a key have the version that won; they are told apart before whole records are moved.
        versions = maybe_among(staged, key_hashes(candidates, key), key).select(*key, *attrs).distinct()
        losing = versions.join(winners, key).where(changed)
        staged = maybe_among(staged, key_hashes(losing, [*key, *attrs]), [*key, *attrs])
    return null_key.unionByName(_as_rejects(staged.join(winners, key).where(changed), target, "repeated_key"))


def customer_rejects(staged: DataFrame, candidates: DataFrame) -> DataFrame:
    return _key_rejects(staged, candidates, CUSTOMER_KEY, ["customer_address", "customer_birthday"], "d_customer")


def craftsman_rejects(staged: DataFrame, candidates: DataFrame) -> DataFrame:
    return _key_rejects(staged, candidates, CRAFTSMAN_KEY, ["craftsman_address", "craftsman_birthday"], "d_craftsman")


def product_rejects(staged: DataFrame, candidates: DataFrame) -> DataFrame:
    return _key_rejects(staged, candidates, PRODUCT_KEY, ["product_type"], "d_product")


def dimension_rejects(staged: DataFrame, customers: DataFrame, craftsmen: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Records that a dimension refuses: a NULL key part, or a losing version of a repeated key."""
    return craftsman_rejects(staged, craftsmen).unionByName(customer_rejects(staged, customers)).unionByName(
        product_rejects(staged, products))


def fact_rejects(staged: DataFrame, resolved: DataFrame, kept: DataFrame) -> DataFrame:
    """Records refused by the fact step: a NULL key part, or a losing repeated match key."""
    null_key = _as_rejects(staged.where(any_null(FACT_RECORD_KEY)), "f_order", "null_key")
    facts = resolved.where(F.col("order_created_date").isNotNull()).select(
        *RECORD_COLUMNS, F.col("w_product_id").alias("product_id_w"),
        F.col("w_craftsman_id").alias("craftsman_id_w"), F.col("w_customer_id").alias("customer_id_w"))
    w = kept.select(F.col("product_id").alias("product_id_w"), F.col("craftsman_id").alias("craftsman_id_w"),
                    F.col("customer_id").alias("customer_id_w"), "order_created_date",
                    F.col("order_completion_date").alias("_w_completion"),
                    F.col("source_order_id").alias("_w_oid"), F.col("order_status").alias("_w_status"))
    keys = ["product_id_w", "craftsman_id_w", "customer_id_w", "order_created_date"]
    joined = facts.join(w, keys, "inner")
    lost = joined.where(differs("order_completion_date", "_w_completion") | differs("order_id", "_w_oid")
                        | differs("order_status", "_w_status"))
    return null_key.unionByName(_as_rejects(lost, "f_order", "repeated_key").distinct())


def contested_records(staged: DataFrame, kept: DataFrame, d_craftsman: DataFrame, d_customer: DataFrame,
                      d_product: DataFrame) -> DataFrame:
    """Staged records that may share their fact match key with another one, with their warehouse ids."""
    keys = kept.where("n_staged > 1").select(*FACT_MATCH_KEY)
    for dimension, key, id_col in ((d_craftsman, CRAFTSMAN_KEY, "craftsman_id"), (d_product, PRODUCT_KEY, "product_id"),
                                   (d_customer, CUSTOMER_KEY, "customer_id")):
        keys = keys.join(dimension.select(id_col, *key), id_col)
    records = maybe_among(staged, key_hashes(keys, FACT_RECORD_KEY), FACT_RECORD_KEY)
    return resolve_records(records, d_craftsman, d_customer, d_product)


# --- the whole load -------------------------------------------------------------------------

@dataclass(frozen=True)
class LoadResult:
    staged: DataFrame
    star: Star
    rejects: DataFrame
    merge_counts: DataFrame


ACTION_COUNTS = "target string, n_inserted long, n_updated long, n_unchanged long, n_untouched long"


def _write_merged(merged: DataFrame, target: str, out_dir: str, spark: SparkSession):
    """Write one merged table, counting its merge actions on the way; return (table read back, counts)."""
    actions = [INSERT, UPDATE, UNCHANGED, UNTOUCHED]
    seen = Observation()
    counted = merged.observe(seen, *[F.count_if(F.col(ACTION) == F.lit(a)).alias(a) for a in actions])
    counted.drop(ACTION).write.mode("overwrite").parquet(table_path(out_dir, target))
    table = scan_table(spark, table_path(out_dir, target), STAR_SCHEMAS[target])
    return table, spark.createDataFrame([(target, *[seen.get[a] for a in actions])], ACTION_COUNTS)


#: Per dimension: its candidates among the staged records, their merge, and the records that it refuses.
DIMENSION_STEPS = {
    "d_craftsman": (candidate_craftsmen, upsert_craftsmen, craftsman_rejects),
    "d_product": (candidate_products, upsert_products, product_rejects),
    "d_customer": (candidate_customers, upsert_customers, customer_rejects),
}


def load_dimension(spark: SparkSession, staged: DataFrame, star: Star, target: str, load_ts, out_dir: str,
                   touch_unchanged: bool = False):
    """Upsert one dimension; returns (the table as written, counts, candidates).

    Candidates are written once: the merge and the rejects both read them.
    """
    candidates_of, upsert, _ = DIMENSION_STEPS[target]
    candidates = stored(candidates_of(staged), "candidates")
    merged = upsert(getattr(star, target), candidates.drop("n_versions"), load_ts, touch_unchanged)
    return *_write_merged(merged, target, out_dir, spark), candidates


def run_dimension_load(spark: SparkSession, staged: DataFrame, star: Star, load_ts, out_dir: str,
                       touch_unchanged: bool = False):
    """Upsert the three dimensions at the same time; returns (dims as written, counts, candidates by member)."""
    def run(target: str):
        return load_dimension(spark, staged, star, target, load_ts, out_dir, touch_unchanged)

    with ThreadPoolExecutor() as at_once:
        tables, counts, candidates = zip(*at_once.map(run, DIMENSION_STEPS), strict=True)
    return tables, reduce(DataFrame.unionByName, counts), dict(zip(("craftsman", "product", "customer"), candidates, strict=True))


def stage_to(spark: SparkSession, sources: Sources, out_dir: str) -> DataFrame:
    """Write the staged records once, which every later step reads, and beside them the orders without a parent row."""
    orphan_source_orders(sources).write.mode("overwrite").parquet(table_path(out_dir, "orphan_orders"))
    stage_source_orders(sources).write.mode("overwrite").option("compression", "zstd").parquet(table_path(out_dir, "staged_orders"))
    return scan_table(spark, table_path(out_dir, "staged_orders"), ORDER_RECORD)


def run_load(spark: SparkSession, sources: Sources, star: Star, load_ts, out_dir: str,
             touch_unchanged: bool = False) -> LoadResult:
    """The whole load, written under ``out_dir`` (dimensions before facts, rejects beside)."""
    staged = stage_to(spark, sources, out_dir)
    (d_craftsman, d_product, d_customer), dim_counts, cands = run_dimension_load(
        spark, staged, star, load_ts, out_dir, touch_unchanged)
    kept = stored(kept_facts(resolved_facts(staged, d_craftsman, d_customer, d_product)), "kept-facts")
    f_order, fact_counts = _write_merged(upsert_orders(star.f_order, kept, load_ts, touch_unchanged),
                                         "f_order", out_dir, spark)
    rejects = dimension_rejects(staged, cands["customer"], cands["craftsman"], cands["product"]).unionByName(
        fact_rejects(staged, contested_records(staged, kept, d_craftsman, d_customer, d_product), kept.where("n_staged > 1")))
    rejects.write.mode("overwrite").parquet(table_path(out_dir, "load_rejects"))
    rejects = spark.read.parquet(table_path(out_dir, "load_rejects"))
    rejected = rejects.groupBy("target").agg(F.count(F.lit(1)).alias("n_rejected"))
    counts = dim_counts.unionByName(fact_counts).join(rejected, "target", "left").select(
        "target", "n_inserted", "n_updated", "n_unchanged", "n_untouched",
        F.coalesce(F.col("n_rejected"), F.lit(0)).cast("bigint").alias("n_rejected"))
    return LoadResult(staged, Star(f_order, d_customer, d_craftsman, d_product), rejects, counts)


def double_counted_orders(staged: DataFrame, star: Star) -> DataFrame:
    """Staged orders that will add a second fact beside an existing one because their price moved.

    A record matches a fact on customer, craftsman (exact name and email in the
    current dimensions) and creation date, with the same product name and
    description but another price; records whose full key already has a fact
    are left out.
    """
    described = ["product_name", "product_description"]
    records = staged.select(
        F.col("order_id").alias("source_order_id"), F.col("product_price").alias("staged_price"), "order_created_date",
        key_digest(described).alias("_product"), key_digest(CRAFTSMAN_KEY).alias("_craftsman"), key_digest(CUSTOMER_KEY).alias("_customer"))
    records = records.join(star.d_craftsman.select(key_digest(CRAFTSMAN_KEY).alias("_craftsman"), "craftsman_id"), "_craftsman") \
        .join(star.d_customer.select(key_digest(CUSTOMER_KEY).alias("_customer"), "customer_id"), "_customer")
    products = star.d_product.select("product_id", key_digest(described).alias("_product"), F.col("product_price").alias("fact_price"))
    facts = star.f_order.select("order_id", *FACT_MATCH_KEY).join(products, "product_id")
    near = ["craftsman_id", "customer_id", "order_created_date", "_product"]
    has_fact = F.max(F.col("fact_price") == F.col("staged_price")).over(Window.partitionBy(*near, "staged_price"))
    return records.join(facts, near).withColumn("_has_fact", has_fact).where(
        ~F.coalesce("_has_fact", F.lit(False)) & (F.col("staged_price") != F.col("fact_price"))).select(
        "source_order_id", "order_id", "staged_price", "fact_price").distinct()


# Reference SQL (DuckDB dialect) for the load, over the source and star tables
# registered under their own names, with load_ts = 2025-01-06 03:00:00. New
# surrogate ids are the largest existing id plus the row number in natural-key
# order, which is what ``assign_dense_ids`` produces.

def _staged_sql() -> str:
    from loomstar.plans.staging import STAGED_RECORDS_SQL
    return STAGED_RECORDS_SQL


LOAD_TS_SQL = "TIMESTAMP '2025-01-06 03:00:00'"


def member_candidates_sql(member: str) -> str:
    n, e, a, b = (f"{member}_{x}" for x in ("name", "email", "address", "birthday"))
    return f"""
    SELECT {n}, {e}, {a}, {b}, n_versions FROM (
        SELECT {n}, {e}, {a}, {b},
               count(DISTINCT ({a}, {b})) OVER (PARTITION BY {n}, {e}) AS n_versions,
               row_number() OVER (PARTITION BY {n}, {e} ORDER BY order_created_date DESC NULLS LAST,
                                  order_id DESC NULLS LAST, {a} DESC NULLS LAST, {b} DESC NULLS LAST) AS rn
        FROM staged WHERE {n} IS NOT NULL AND {e} IS NOT NULL) WHERE rn = 1"""


PRODUCT_CANDIDATES_SQL_BODY = """
    SELECT product_name, product_description, product_price, product_type, n_versions FROM (
        SELECT product_name, product_description, product_price, product_type,
               count(DISTINCT coalesce(product_type, chr(0) || 'null')) OVER (
                   PARTITION BY product_name, product_description, product_price) AS n_versions,
               row_number() OVER (PARTITION BY product_name, product_description, product_price
                                  ORDER BY order_created_date DESC NULLS LAST, order_id DESC NULLS LAST,
                                  product_type DESC NULLS LAST) AS rn
        FROM staged WHERE product_name IS NOT NULL AND product_description IS NOT NULL
              AND product_price IS NOT NULL) WHERE rn = 1"""


def member_upsert_sql(member: str, table: str) -> str:
    n, e, a, b, i = (f"{member}_{x}" for x in ("name", "email", "address", "birthday", "id"))
    return f"""
    SELECT d.{i}, d.{n}, CASE WHEN c.{n} IS NOT NULL THEN c.{a} ELSE d.{a} END AS {a},
           CASE WHEN c.{n} IS NOT NULL THEN c.{b} ELSE d.{b} END AS {b}, d.{e},
           CASE WHEN c.{n} IS NOT NULL AND (c.{a} IS DISTINCT FROM d.{a} OR c.{b} IS DISTINCT FROM d.{b})
                THEN {LOAD_TS_SQL} ELSE d.load_dttm END AS load_dttm
    FROM {table} d LEFT JOIN cand_{member} c ON c.{n} = d.{n} AND c.{e} = d.{e}
    UNION ALL
    SELECT (SELECT coalesce(max({i}), 0) FROM {table}) + row_number() OVER (ORDER BY c.{n}, c.{e}),
           c.{n}, c.{a}, c.{b}, c.{e}, {LOAD_TS_SQL}
    FROM cand_{member} c WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{n} = c.{n} AND d.{e} = c.{e})"""


PRODUCT_UPSERT_SQL_BODY = f"""
    SELECT d.product_id, d.product_name, d.product_description,
           CASE WHEN c.product_name IS NOT NULL THEN c.product_type ELSE d.product_type END AS product_type,
           d.product_price,
           CASE WHEN c.product_name IS NOT NULL AND c.product_type IS DISTINCT FROM d.product_type
                THEN {LOAD_TS_SQL} ELSE d.load_dttm END AS load_dttm
    FROM d_product d LEFT JOIN cand_product c ON c.product_name = d.product_name
         AND c.product_description = d.product_description AND c.product_price = d.product_price
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM d_product)
           + row_number() OVER (ORDER BY c.product_name, c.product_description, c.product_price),
           c.product_name, c.product_description, c.product_type, c.product_price, {LOAD_TS_SQL}
    FROM cand_product c WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_name = c.product_name
         AND d.product_description = c.product_description AND d.product_price = c.product_price)"""


def _load_ctes() -> str:
    return f"""WITH {_staged_sql()},
cand_customer AS ({member_candidates_sql("customer")}),
cand_craftsman AS ({member_candidates_sql("craftsman")}),
cand_product AS ({PRODUCT_CANDIDATES_SQL_BODY}),
new_customer AS ({member_upsert_sql("customer", "d_customer")}),
new_craftsman AS ({member_upsert_sql("craftsman", "d_craftsman")}),
new_product AS ({PRODUCT_UPSERT_SQL_BODY}),
resolved AS (
    SELECT p.product_id, k.craftsman_id, u.customer_id, s.order_created_date, s.order_completion_date,
           s.order_status, s.order_id AS source_order_id
    FROM staged s
    JOIN new_craftsman k ON k.craftsman_name = s.craftsman_name AND k.craftsman_email = s.craftsman_email
    JOIN new_customer u ON u.customer_name = s.customer_name AND u.customer_email = s.customer_email
    JOIN new_product p ON p.product_name = s.product_name AND p.product_description = s.product_description
         AND p.product_price = s.product_price),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date
                                     ORDER BY order_completion_date DESC NULLS LAST,
                                              source_order_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
        FROM resolved WHERE order_created_date IS NOT NULL) WHERE rn = 1),
new_order AS (
    SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
           CASE WHEN k.product_id IS NOT NULL THEN k.order_completion_date ELSE f.order_completion_date END
               AS order_completion_date,
           CASE WHEN k.product_id IS NOT NULL THEN k.order_status ELSE f.order_status END AS order_status,
           CASE WHEN k.product_id IS NOT NULL AND (k.order_completion_date IS DISTINCT FROM f.order_completion_date
                     OR k.order_status IS DISTINCT FROM f.order_status) THEN {LOAD_TS_SQL}
                ELSE f.load_dttm END AS load_dttm
    FROM f_order f LEFT JOIN kept k ON k.product_id = f.product_id AND k.craftsman_id = f.craftsman_id
         AND k.customer_id = f.customer_id AND k.order_created_date = f.order_created_date
    UNION ALL
    SELECT (SELECT coalesce(max(order_id), 0) FROM f_order)
           + row_number() OVER (ORDER BY k.product_id, k.craftsman_id, k.customer_id, k.order_created_date),
           k.product_id, k.craftsman_id, k.customer_id, k.order_created_date, k.order_completion_date,
           k.order_status, {LOAD_TS_SQL}
    FROM kept k WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE k.product_id = f.product_id
         AND k.craftsman_id = f.craftsman_id AND k.customer_id = f.customer_id
         AND k.order_created_date = f.order_created_date))"""


def _candidates_only_ctes() -> str:
    return f"""WITH {_staged_sql()},
cand_customer AS ({member_candidates_sql("customer")}),
cand_craftsman AS ({member_candidates_sql("craftsman")}),
cand_product AS ({PRODUCT_CANDIDATES_SQL_BODY})"""


CANDIDATE_CUSTOMERS_SQL = _candidates_only_ctes() + " SELECT * FROM cand_customer"
CANDIDATE_CRAFTSMEN_SQL = _candidates_only_ctes() + " SELECT * FROM cand_craftsman"
CANDIDATE_PRODUCTS_SQL = _candidates_only_ctes() + " SELECT * FROM cand_product"
UPSERT_CUSTOMERS_SQL = _load_ctes() + " SELECT * FROM new_customer"
UPSERT_CRAFTSMEN_SQL = _load_ctes() + " SELECT * FROM new_craftsman"
UPSERT_PRODUCTS_SQL = _load_ctes() + " SELECT * FROM new_product"
UPSERTED_CUSTOMERS_AND_ORDERS_SQL = _load_ctes()
RESOLVE_SURROGATE_KEYS_SQL = _load_ctes() + " SELECT * FROM resolved"
UPSERT_ORDERS_SQL = _load_ctes() + " SELECT * FROM new_order"
LOAD_WAREHOUSE_SQL = UPSERT_ORDERS_SQL

ASSIGN_SURROGATE_KEYS_SQL = _candidates_only_ctes() + """
SELECT customer_name, customer_email,
       (SELECT coalesce(max(customer_id), 0) FROM d_customer)
       + row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id
FROM cand_customer c
WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = c.customer_name
                  AND d.customer_email = c.customer_email)"""

CUSTOMER_ATTRIBUTE_CHANGES_SQL = _candidates_only_ctes() + """
SELECT d.customer_id, d.customer_address AS old_address, c.customer_address AS new_address,
       d.customer_birthday AS old_birthday, c.customer_birthday AS new_birthday
FROM d_customer d JOIN cand_customer c ON c.customer_name = d.customer_name AND c.customer_email = d.customer_email
WHERE c.customer_address IS DISTINCT FROM d.customer_address
   OR c.customer_birthday IS DISTINCT FROM d.customer_birthday"""

ORDER_STATUS_CHANGES_SQL = f"""WITH {_staged_sql()},
resolved AS (
    SELECT p.product_id, k.craftsman_id, u.customer_id, s.order_created_date, s.order_completion_date,
           s.order_status, s.order_id AS source_order_id
    FROM staged s
    JOIN d_craftsman k ON k.craftsman_name = s.craftsman_name AND k.craftsman_email = s.craftsman_email
    JOIN d_customer u ON u.customer_name = s.customer_name AND u.customer_email = s.customer_email
    JOIN d_product p ON p.product_name = s.product_name AND p.product_description = s.product_description
         AND p.product_price = s.product_price),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date
                                     ORDER BY order_completion_date DESC NULLS LAST,
                                              source_order_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
        FROM resolved WHERE order_created_date IS NOT NULL) WHERE rn = 1)
SELECT f.order_id, f.order_status AS old_status, k.order_status AS new_status,
       f.order_completion_date AS old_completion_date, k.order_completion_date AS new_completion_date
FROM f_order f JOIN kept k ON k.product_id = f.product_id AND k.craftsman_id = f.craftsman_id
     AND k.customer_id = f.customer_id AND k.order_created_date = f.order_created_date
WHERE k.order_status IS DISTINCT FROM f.order_status
   OR k.order_completion_date IS DISTINCT FROM f.order_completion_date"""


def _reject_rows_sql(target: str, reason: str, source: str, where: str) -> str:
    return f"SELECT '{target}' AS target, '{reason}' AS reason, s.* FROM {source} s WHERE {where}"


def _member_reject_sql(member: str, target: str) -> str:
    n, e, a, b = (f"{member}_{x}" for x in ("name", "email", "address", "birthday"))
    return (_reject_rows_sql(target, "null_key", "staged", f"s.{n} IS NULL OR s.{e} IS NULL")
            + f""" UNION ALL SELECT '{target}', 'repeated_key', s.* FROM staged s
            JOIN cand_{member} c ON c.{n} = s.{n} AND c.{e} = s.{e}
            WHERE s.{a} IS DISTINCT FROM c.{a} OR s.{b} IS DISTINCT FROM c.{b}""")


LOAD_REJECTS_SQL = _load_ctes() + f""",
rejects AS (
    {_member_reject_sql("craftsman", "d_craftsman")}
    UNION ALL {_member_reject_sql("customer", "d_customer")}
    UNION ALL {_reject_rows_sql("d_product", "null_key", "staged",
                                "s.product_name IS NULL OR s.product_description IS NULL OR s.product_price IS NULL")}
    UNION ALL SELECT 'd_product', 'repeated_key', s.* FROM staged s
        JOIN cand_product c ON c.product_name = s.product_name AND c.product_description = s.product_description
             AND c.product_price = s.product_price
        WHERE s.product_type IS DISTINCT FROM c.product_type
    UNION ALL {_reject_rows_sql("f_order", "null_key", "staged",
        "s.craftsman_name IS NULL OR s.craftsman_email IS NULL OR s.customer_name IS NULL "
        "OR s.customer_email IS NULL OR s.product_name IS NULL OR s.product_description IS NULL "
        "OR s.product_price IS NULL OR s.order_created_date IS NULL")}
    UNION ALL SELECT DISTINCT 'f_order', 'repeated_key', s.* FROM staged s
        JOIN new_craftsman k ON k.craftsman_name = s.craftsman_name AND k.craftsman_email = s.craftsman_email
        JOIN new_customer u ON u.customer_name = s.customer_name AND u.customer_email = s.customer_email
        JOIN new_product p ON p.product_name = s.product_name AND p.product_description = s.product_description
             AND p.product_price = s.product_price
        JOIN kept w ON w.product_id = p.product_id AND w.craftsman_id = k.craftsman_id
             AND w.customer_id = u.customer_id AND w.order_created_date = s.order_created_date
        WHERE s.order_completion_date IS DISTINCT FROM w.order_completion_date
           OR s.order_id IS DISTINCT FROM w.source_order_id OR s.order_status IS DISTINCT FROM w.order_status)
SELECT * FROM rejects"""
