"""Histories are read once, and only changed orders are compared. All rows are made up for the tests."""

import datetime as dt

from loomstar.plans import members
from loomstar.schemas import ORDER_RECORD

from .test_staging_checks import ORDER, plan_of

MONDAY, TUESDAY = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def test_member_history_reads_the_records_once(spark):
    rows = [(*ORDER.values(), MONDAY), (*(ORDER | {"order_id": 2, "customer_address": "2 High Street"}).values(), TUESDAY)]
    records = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_RECORD) + ", valid_from date")
    found = members.member_history(records)
    assert sorted(((row.member_type, row.address, row.valid_from, row.valid_to) for row in found.collect()), key=str) == [
        ("craftsman", "1 Mill Lane", MONDAY, None), ("customer", "2 High Street", TUESDAY, None), ("customer", None, MONDAY, TUESDAY)]
    assert plan_of(found).count("LogicalRDD") == 1
