"""The incremental refresh: full rebuild, repeat runs, recovery and agreement with a full rebuild."""

import datetime as dt

import pytest
from loomstar.plans.report import monthly_customer_report
from loomstar.schemas import  WATERMARK_SCHEMA
from loomstar.sources.tables import  scan_table

WATERMARK = dt.datetime(2024, 12, 1)


def test_missing_column_stops_the_read(spark, scratch):
    spark.createDataFrame([(1, WATERMARK)], "id long, loaded timestamp").write.parquet(f"{scratch}/log")
    with pytest.raises(ValueError, match="load_dttm"):
        scan_table(spark, f"{scratch}/log", WATERMARK_SCHEMA)
