"""Staging and load queries against their reference SQL."""

import datetime as dt

import pytest

from loomstar import jobs
from loomstar.plans import load, staging

from .oracle import assert_matches_sql, duckdb_over

CASES = [
    ("conform_wide", staging.CONFORM_WIDE_SQL),
    ("conform_paired", staging.CONFORM_PAIRED_SQL),
    ("conform_normalized", staging.CONFORM_NORMALIZED_SQL),
    ("conform_external", staging.CONFORM_EXTERNAL_SQL),
    ("stage_source_orders", staging.STAGE_SOURCE_ORDERS_SQL),
    ("orphan_source_orders", staging.ORPHAN_SOURCE_ORDERS_SQL),
    ("cross_source_copies", staging.CROSS_SOURCE_COPIES_SQL),
    ("member_attribute_conflicts", staging.MEMBER_ATTRIBUTE_CONFLICTS_SQL),
    ("validate_source_orders", staging.VALIDATE_SOURCE_ORDERS_SQL),
    ("candidate_customers", load.CANDIDATE_CUSTOMERS_SQL),
    ("candidate_craftsmen", load.CANDIDATE_CRAFTSMEN_SQL),
    ("candidate_products", load.CANDIDATE_PRODUCTS_SQL),
    ("assign_surrogate_keys", load.ASSIGN_SURROGATE_KEYS_SQL),
    ("customer_attribute_changes", load.CUSTOMER_ATTRIBUTE_CHANGES_SQL),
    ("order_status_changes", load.ORDER_STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    tables = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(jobs, name)(spark, tables), duckdb_over(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_load_matches_reference_sql(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    con = duckdb_over(tables)
    result = jobs.run_load(spark, tables, dt.datetime(2025, 1, 6, 3, 0), out_dir=scratch)
    assert_matches_sql(result.star.f_order, con, load.UPSERT_ORDERS_SQL)
    assert_matches_sql(result.star.d_customer, con, load.UPSERT_CUSTOMERS_SQL)
    assert_matches_sql(result.star.d_craftsman, con, load.UPSERT_CRAFTSMEN_SQL)
    assert_matches_sql(result.star.d_product, con, load.UPSERT_PRODUCTS_SQL)
    assert_matches_sql(result.rejects, con, load.LOAD_REJECTS_SQL)
    counts = {r.target: r for r in result.merge_counts.collect()}
    assert set(counts) == {"d_craftsman", "d_product", "d_customer", "f_order"}
    assert counts["f_order"].n_rejected == result.rejects.where("target = 'f_order'").count()


def test_repeated_load_changes_nothing(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    first = jobs.run_load(spark, tables, dt.datetime(2025, 1, 6, 3, 0), out_dir=f"{scratch}/first")
    # The second load reads the sources again and the star the first load wrote.
    from loomstar.plans.load import run_load
    from loomstar.sources.tables import read_sources

    second = run_load(spark, read_sources(spark, tables), first.star, dt.datetime(2025, 1, 7, 3, 0),
                      f"{scratch}/second")
    for name in ("f_order", "d_customer", "d_craftsman", "d_product"):
        a, b = getattr(first.star, name), getattr(second.star, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert {r.target: r.n_updated + r.n_inserted for r in second.merge_counts.collect()} == {
        "d_craftsman": 0, "d_product": 0, "d_customer": 0, "f_order": 0}
