"""Checks on order records: exact answers, found without moving whole records. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StringType, StructField, StructType

from loomstar.plans import staging
from loomstar.schemas import ORDER_RECORD

ORDER = {
    "order_id": 1, "order_created_date": dt.date(2024, 3, 1), "order_completion_date": None, "order_status": "created",
    "craftsman_id": 5, "craftsman_name": "Ada", "craftsman_address": "1 Mill Lane", "craftsman_birthday": None,
    "craftsman_email": "ada@shop.example", "product_id": 9, "product_name": "Mug", "product_description": "Clay",
    "product_type": "pottery", "product_price": Decimal("12.50"), "customer_id": 7, "customer_name": "Bo",
    "customer_address": None, "customer_birthday": dt.date(1990, 1, 1), "customer_email": "bo@post.example",
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_compared_in_all_columns(spark):
    rows = [(ORDER, "s1"), (ORDER, "s2"), (ORDER | {"order_id": 2}, "s1"), (ORDER | {"order_id": 2, "customer_address": ""}, "s3"),
            (ORDER | {"order_id": 3}, "s1"), (ORDER | {"order_id": 3, "product_price": Decimal("13")}, "s1")]
    schema = StructType([*ORDER_RECORD.fields, StructField("source", StringType())])
    tagged = spark.createDataFrame([(*row.values(), source) for row, source in rows], schema)
    found = staging.cross_source_copies(tagged)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, ["s1", "s2"], True), (2, 2, 2, ["s1", "s3"], False)]
    assert "Expand" not in plan_of(found), "each record is moved several times"


def test_member_conflicts_read_the_records_once(spark):
    rows = [ORDER, ORDER, ORDER | {"order_id": 2, "customer_id": 8, "customer_address": "2 High Street"},
            ORDER | {"order_id": 3, "craftsman_email": None, "craftsman_address": "elsewhere"}]
    found = staging.member_attribute_conflicts(spark.createDataFrame([tuple(row.values()) for row in rows], ORDER_RECORD))
    assert [tuple(row) for row in found.collect()] == [("customer", "Bo", "bo@post.example", 2, 3, 2)]
    assert plan_of(found).count("LogicalRDD") == 1
