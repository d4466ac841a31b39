"""Times per status, the repair of duplicate members, and the steps that loads and refreshes write down."""

import datetime as dt

import pytest

from loomstar import jobs
from loomstar.plans import repair, stages
from loomstar.plans.report import report_as_of
from loomstar.plans.staging import ORPHAN_SOURCE_ORDERS_SQL
from loomstar.sources.tables import read_star

from .oracle import assert_matches_sql, duckdb_over

LOAD_TS = dt.datetime(2025, 1, 6, 3, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stage_times_match_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.craftsman_stage_times(spark, tables), duckdb_over(tables), stages.CRAFTSMAN_STAGE_TIMES_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_moves_facts_once(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    star = read_star(spark, tables)
    report_as_of(star, dt.datetime(2024, 12, 16)).write.parquet(f"{scratch}/report")
    fixed = repair.merge_duplicate_members(spark, star, LOAD_TS, f"{scratch}/star", f"{scratch}/report")
    assert_matches_sql(fixed.f_order, duckdb_over(tables), repair.MERGE_DUPLICATE_MEMBERS_SQL)
    gone = star.d_customer.join(fixed.d_customer, "customer_id", "left_anti")
    report = spark.read.parquet(f"{scratch}/star/customers_report_datamart.parquet")
    before = spark.read.parquet(f"{scratch}/report")
    assert report.join(gone, "customer_id", "left_semi").count() == 0
    assert report.count() == before.join(gone, "customer_id", "left_anti").count()
    again = repair.merge_duplicate_members(spark, fixed, dt.datetime(2025, 1, 7), f"{scratch}/again")
    for name in ("f_order", "d_customer", "d_craftsman", "d_product"):
        a, b = getattr(fixed, name), getattr(again, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
