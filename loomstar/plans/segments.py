"""Customers scored by how recently, how often and for how much they order.

A score says in which fifth of all customers a value lies. The four values that part the fifths are found
by rank in a distributed sort, so scoring itself is a comparison in each row and no task sees all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.operators.keys import assign_dense_ids
from loomstar.operators.star import of_known_customers, priced_facts
from loomstar.plans.report import STAR_LINES_SQL
from loomstar.session import stored
from loomstar.sources.tables import Star

SCORES = 5


def cut_points(rows: DataFrame, value: str, n: int, parts: int = SCORES) -> list:
    """The values at the end of each of ``parts`` equal parts of ``n`` sorted rows, but for the last part."""
    ranks = [-(-k * n // parts) for k in range(1, parts)]
    ranked = assign_dense_ids(rows.select(value), [value], "_rank").where(F.col("_rank").isin(ranks))
    found = {row["_rank"]: row[value] for row in ranked.collect()}
    return [found[rank] for rank in ranks if rank in found]


def score(value: str, cuts: list) -> Column:
    """1 plus the number of ``cuts`` below the value: equal values score the same. NULL counts as the lowest value."""
    passed = [F.when(F.col(value).isNotNull() if cut is None else F.col(value) > F.lit(cut), 1).otherwise(0) for cut in cuts]
    return sum(passed, F.lit(1)).cast("int")


def customer_segments(star: Star) -> DataFrame:
    """One row per customer with an order line: last order, number of orders, spend, and a score from 1 to 5 for each."""
    customers = priced_facts(star).groupBy("customer_id").agg(
        F.max("order_created_date").alias("last_order_date"), F.count(F.lit(1)).alias("count_order"),
        F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(25,2)").alias("spend"))
    customers = stored(of_known_customers(customers, star), "customer-values")
    n = customers.count()
    scores = {"recency_score": "last_order_date", "frequency_score": "count_order", "spend_score": "spend"}
    return customers.select("customer_id", *scores.values(), *[
        score(value, cut_points(customers, value, n)).alias(name) for name, value in scores.items()])


# Reference SQL (DuckDB dialect): each score from the number of customers with a lower value.

CUSTOMER_SEGMENTS_SQL = f"""
WITH {STAR_LINES_SQL},
dated AS (SELECT l.customer_id, l.product_price, f.order_created_date FROM lines l JOIN f_order f USING (order_id)),
c AS (SELECT customer_id, max(order_created_date) AS last_order_date, count(*) AS count_order,
             CAST(coalesce(sum(product_price), 0) AS DECIMAL(25,2)) AS spend FROM dated GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY count_order) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
