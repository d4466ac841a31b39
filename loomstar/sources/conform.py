"""Bringing each order source to the canonical 19-column order record.

Nothing is cleaned, trimmed, recased or filtered: values are copied as they are.
Joins are inner equi-joins, so an order whose parent row is missing, or whose
join id is NULL, drops out, and a parent id listed twice gives one record per
parent row. Which side is broadcast is left to Spark's size-checked planner; a
parent table that outgrows the broadcast threshold is joined by sort-merge, with
adaptive skew splitting for the one customer who places a tenth of all orders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.keys import key_hashes, maybe_among, surely_not_among
from loomstar.schemas import CRAFTSMAN, CUSTOMER, ORDER, PRODUCT, RECORD_COLUMNS
from loomstar.sources.tables import Sources

SOURCE_TAGS = ("s1", "s2", "s3", "ext")
#: The sources' tables with one row per order.
ORDER_SOURCES = ("wide", "orders_customers", "normalized_orders", "external_orders")


def _names(group):
    return [name for name, _ in group]


def conform_wide(wide: DataFrame) -> DataFrame:
    """The denormalised source already has every column; project them in canonical order."""
    return wide.select(*RECORD_COLUMNS)


def conform_paired(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Orders with customers, completed by the catalogue row of their (product, craftsman) pair."""
    o = orders_customers.alias("o")
    c = masters_products.alias("c")
    joined = o.join(c, (F.col("o.product_id") == F.col("c.product_id"))
                    & (F.col("o.craftsman_id") == F.col("c.craftsman_id")), "inner")
    cols = ([F.col(f"o.{n}") for n in _names(ORDER)] + [F.col(f"c.{n}") for n in _names(CRAFTSMAN)]
            + [F.col(f"c.{n}") for n in _names(PRODUCT)] + [F.col(f"o.{n}") for n in _names(CUSTOMER)])
    return joined.select(*cols)


def conform_normalized(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with products, completed by their craftsman and customer rows."""
    o = orders.alias("o")
    k = craftsmen.alias("k")
    u = customers.alias("u")
    joined = o.join(k, F.col("o.craftsman_id") == F.col("k.craftsman_id"), "inner").join(
        u, F.col("o.customer_id") == F.col("u.customer_id"), "inner")
    cols = ([F.col(f"o.{n}") for n in _names(ORDER)] + [F.col(f"k.{n}") for n in _names(CRAFTSMAN)]
            + [F.col(f"o.{n}") for n in _names(PRODUCT)] + [F.col(f"u.{n}") for n in _names(CUSTOMER)])
    return joined.select(*cols)


def conform_external(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The external shop's orders, completed by its own customer rows (its ids kept as they are)."""
    o = products_orders.alias("o")
    u = customers.alias("u")
    joined = o.join(u, F.col("o.customer_id") == F.col("u.customer_id"), "inner")
    cols = ([F.col(f"o.{n}") for n in _names(ORDER)] + [F.col(f"o.{n}") for n in _names(CRAFTSMAN)]
            + [F.col(f"o.{n}") for n in _names(PRODUCT)] + [F.col(f"u.{n}") for n in _names(CUSTOMER)])
    return joined.select(*cols)


def conformed_sources(sources: Sources) -> dict[str, DataFrame]:
    """Each source's records, keyed by its tag."""
    return {
        "s1": conform_wide(sources.wide),
        "s2": conform_paired(sources.masters_products, sources.orders_customers),
        "s3": conform_normalized(sources.normalized_orders, sources.normalized_craftsmen,
                                 sources.normalized_customers),
        "ext": conform_external(sources.external_orders, sources.external_customers),
    }


def union_sources(*conformed: DataFrame) -> DataFrame:
    """``UNION`` of conformed records: rows equal in all 19 columns kept once, NULLs equal.

    One ``distinct`` over the whole union; Spark removes repeats map-side first,
    so copies of a record never travel together to one task.
    """
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df)
    return out.distinct()


def stage_source_orders(sources: Sources) -> DataFrame:
    """All four sources conformed and unioned without repeats.

    A record can only be repeated if its order id is. So only records of such orders are compared; the others
    aren't moved for it.
    """
    ids = reduce(DataFrame.union, [df.select("order_id") for df in conformed_sources(sources).values()])
    repeated = key_hashes(ids.groupBy("order_id").count().where("count > 1"), ["order_id"])

    def conformed(keep: Callable[[DataFrame, DataFrame, list[str]], DataFrame]) -> list[DataFrame]:
        orders = {name: keep(getattr(sources, name), repeated, ["order_id"]) for name in ORDER_SOURCES}
        return list(conformed_sources(replace(sources, **orders)).values())

    return reduce(DataFrame.unionByName, [*conformed(surely_not_among), union_sources(*conformed(maybe_among))])


def without_repeats(records: DataFrame) -> DataFrame:
    """Each of the stored ``records`` once. As in ``stage_source_orders``, only those with a repeated order id are moved."""
    repeated = key_hashes(records.groupBy("order_id").count().where("count > 1"), ["order_id"])
    return surely_not_among(records, repeated, ["order_id"]).unionByName(maybe_among(records, repeated, ["order_id"]).distinct())


def tagged_records(sources: Sources) -> DataFrame:
    """Conformed records of every source with a ``source`` tag column (repeats kept)."""
    parts = [df.withColumn("source", F.lit(tag)) for tag, df in conformed_sources(sources).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
