"""What the load overwrites: all addresses and birthdays that customers and craftsmen have had.

On any day a member shows the version on its latest order known by then. Orders only ever join the
sources, so that version is a running maximum over the days on which they came: one pass gives what
loading every day's snapshot in turn would. Orders of one member and day are reduced to their maximum
before they meet, so a buyer with a tenth of all orders brings no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.functions.scalars import all_not_null
from loomstar.plans.history import TAGGED_RECORDS_SQL
from loomstar.plans.load import RECORD_RANK

MEMBERS = ("customer", "craftsman")


def versions_of(history: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Unbroken runs of days on which the member ``keys`` kept all ``values``: [valid_from, valid_to).

    ``history`` has order records with the day from which each is valid. NULLs count as equal.
    """
    by_day = history.where(all_not_null(keys)).groupBy(*keys, "valid_from").agg(
        F.max(F.struct(*RECORD_RANK, *values)).alias("best"))
    days = Window.partitionBy(*keys).orderBy("valid_from")
    held = by_day.withColumn("best", F.max("best").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    held = held.select(*keys, "valid_from", F.struct(*[F.col("best")[value].alias(value) for value in values]).alias("held"))
    starts = held.withColumn("_before", F.lag("held").over(days)).where(~F.col("held").eqNullSafe(F.col("_before")))
    return starts.select(*keys, "held.*", "valid_from", F.lead("valid_from").over(days).alias("valid_to"))


def member_history(history: DataFrame) -> DataFrame:
    """One row for each customer or craftsman, by name and email, and each stretch with one address and birthday."""
    values = ("name", "email", "address", "birthday")
    members = [F.struct(F.lit(member).alias("member_type"), *[F.col(f"{member}_{name}").alias(name) for name in values])
               for member in MEMBERS]
    # One pass for both kinds: the history is costly to read.
    each = history.select(*RECORD_RANK, "valid_from", F.inline(F.array(*members)))
    return versions_of(each, ["member_type", "name", "email"], ["address", "birthday"])


# Reference SQL (DuckDB dialect): the version that wins on each day, then the stretches of equal versions.

def _winners_sql(member: str) -> str:
    return f"""
    SELECT '{member}' AS member_type, {member}_name AS name, {member}_email AS email, {member}_address AS address,
           {member}_birthday AS birthday, day
    FROM days JOIN known ON first_day <= day WHERE {member}_name IS NOT NULL AND {member}_email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, {member}_name, {member}_email
        ORDER BY order_created_date DESC NULLS LAST, order_id DESC NULLS LAST, {member}_address DESC NULLS LAST,
                 {member}_birthday DESC NULLS LAST) = 1"""


MEMBER_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT extract_date AS day FROM order_extracts),
known AS (SELECT r.*, first_day FROM ({TAGGED_RECORDS_SQL}) r JOIN (
    SELECT source_table, order_id, min(extract_date) AS first_day FROM order_extracts GROUP BY ALL) USING (source_table, order_id)),
winners AS ({" UNION ALL ".join(map(_winners_sql, MEMBERS))}),
starts AS (SELECT * FROM winners WINDOW w AS (PARTITION BY member_type, name, email ORDER BY day)
           QUALIFY row_number() OVER w = 1 OR address IS DISTINCT FROM lag(address) OVER w
                OR birthday IS DISTINCT FROM lag(birthday) OVER w)
SELECT member_type, name, email, address, birthday, day AS valid_from,
       lead(day) OVER (PARTITION BY member_type, name, email ORDER BY day) AS valid_to
FROM starts
"""
