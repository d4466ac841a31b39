"""Customers who stand in the warehouse several times because the sources spell them differently.

The load matches names and e-mails exactly, so another case, another Unicode form or a stray space makes a
new member, and the report splits the customer's orders.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loomstar.functions.scalars import all_not_null
from loomstar.plans.load import UPSERTED_CUSTOMERS_AND_ORDERS_SQL
from loomstar.schemas import CUSTOMER_KEY
from loomstar.session import stored
from loomstar.sources.tables import Star


def plain_spelling(text: str) -> str:
    """The text without differences of case, Unicode form and white space; letters that only look alike stay apart."""
    folded = unicodedata.normalize("NFD", text).casefold()
    return " ".join(unicodedata.normalize("NFC", folded).split())


@F.pandas_udf(StringType())
def plain_spellings(texts: pd.Series) -> pd.Series:
    return texts.map(plain_spelling)


def split_customers(star: Star) -> DataFrame:
    """Each spelling of a customer who has several, with the person's first spelling and the orders that it holds."""
    orders = star.f_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    members = star.d_customer.where(all_not_null(CUSTOMER_KEY)).select("customer_id", *CUSTOMER_KEY)
    keys = members.join(orders, "customer_id", "left").groupBy(*CUSTOMER_KEY).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("count_order"))
    spelled = stored(keys.withColumn("_name", plain_spellings("customer_name")).withColumn("_email", plain_spellings("customer_email")),
                     "customer-spellings")
    persons = spelled.groupBy("_name", "_email").agg(
        F.min(F.struct(*CUSTOMER_KEY)).alias("_main"), F.count(F.lit(1)).alias("n_keys")).where("n_keys > 1")
    return spelled.join(persons, ["_name", "_email"]).select(
        *CUSTOMER_KEY, F.col("_main.customer_name").alias("main_name"), F.col("_main.customer_email").alias("main_email"),
        "n_keys", "count_order")


# Reference SQL (DuckDB dialect), after a whole load.

PLAIN_SPELLING_SQL = r"trim(regexp_replace(nfc_normalize(lower(nfc_normalize({0}))), '[\s\p{{Z}}\x{{85}}]+', ' ', 'g'))"

SPLIT_CUSTOMERS_SQL = f"""{UPSERTED_CUSTOMERS_AND_ORDERS_SQL},
keys AS (
    SELECT customer_name, customer_email, count(f.order_id) AS count_order,
           {PLAIN_SPELLING_SQL.format("customer_name")} AS n, {PLAIN_SPELLING_SQL.format("customer_email")} AS e
    FROM new_customer c LEFT JOIN new_order f USING (customer_id)
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL GROUP BY customer_name, customer_email)
SELECT customer_name, customer_email, first_value(customer_name) OVER person AS main_name,
       first_value(customer_email) OVER person AS main_email, count(*) OVER (PARTITION BY n, e) AS n_keys, count_order
FROM keys WINDOW person AS (PARTITION BY n, e ORDER BY customer_name, customer_email)
QUALIFY count(*) OVER (PARTITION BY n, e) > 1
"""
