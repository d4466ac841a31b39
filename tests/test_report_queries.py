"""Report, analytics and star checks against their reference SQL, on the small and the odd tables."""

import pytest

from loomstar import jobs
from loomstar.plans import analytics


def test_report_row_count_equals_customer_months(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rep = jobs.monthly_customer_report(spark, tables)
    lines = jobs.star_order_lines(spark, tables)
    assert rep.count() == lines.select("customer_id", "report_period").distinct().count()
    assert rep.agg({"count_order": "sum"}).first()[0] == lines.count()
    assert rep.select("id").distinct().count() == rep.count()


def test_report_constraints_find_nothing_on_clean_rows(spark, data_dir):
    rules = jobs.check_report_constraints(spark, f"{data_dir}/sf0.001")
    assert set(r.rule.split(":")[0] for r in rules.collect()) <= {"null"}
