"""The sources and their members as they were on earlier days, against SQL that goes day by day."""

import datetime as dt

import pytest

from loomstar import jobs
from loomstar.plans.members import MEMBER_HISTORY_SQL, versions_of
from loomstar.schemas import ORDER_RECORD, RECORD_COLUMNS

from .oracle import assert_matches_sql, duckdb_over


def columns_of(schema) -> str:
    return ", ".join(f"{column.name} {column.dataType.simpleString()}" for column in schema)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_member_history_matches_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.member_history(spark, tables), duckdb_over(tables), MEMBER_HISTORY_SQL)


def test_returning_to_an_earlier_address_starts_a_new_stretch(spark):
    """Made-up orders of one buyer, who moves away and back; a late old order changes nothing."""
    def order(order_id, created, address, known_from):
        values = dict.fromkeys(RECORD_COLUMNS) | {
            "order_id": order_id, "order_created_date": dt.date(2024, 1, created), "customer_name": "A B",
            "customer_email": "a@example.com", "customer_address": address}
        return (*values.values(), dt.date(2024, 2, known_from))

    rows = [order(1, 1, "here", 1), order(2, 5, "there", 3), order(3, 2, "elsewhere", 4), order(4, 9, "here", 6), order(5, 10, None, 8), order(6, 11, None, 9)]
    history = spark.createDataFrame(rows, f"{columns_of(ORDER_RECORD)}, valid_from date")
    found = versions_of(history, ["customer_name", "customer_email"], ["customer_address", "customer_birthday"]).orderBy("valid_from").collect()
    assert [(row["customer_address"], row["valid_from"].day, row["valid_to"] and row["valid_to"].day) for row in found] == [
        ("here", 1, 3), ("there", 3, 6), ("here", 6, 8), (None, 8, None)]
