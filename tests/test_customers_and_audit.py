"""Segments, maturity of months, split customers and the audit of the sources, against their reference SQL."""

import pytest

from loomstar import jobs
from loomstar.plans import maturity, reconcile, segments, spellings
from loomstar.plans.segments import cut_points, score

from .oracle import assert_matches_sql, duckdb_over

CASES = [
    ("customer_segments", segments.CUSTOMER_SEGMENTS_SQL),
    ("report_month_maturity", maturity.REPORT_MONTH_MATURITY_SQL),
    ("reconcile_source_orders", reconcile.RECONCILE_SOURCE_ORDERS_SQL),
    ("split_customers", spellings.SPLIT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[case[0] for case in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    tables = f"{data_dir}/{folder}"
    found = getattr(jobs, name)(spark, tables)
    assert_matches_sql(found, duckdb_over(tables), sql)
    assert found.count() > 0


@pytest.mark.parametrize("values", [[7], [3, 1, 2], [1, 1, 1, 1, 9], [None, None, 4, 4, 5, 6, 7], list(range(11)), []])
def test_scores_count_lower_values(spark, values):
    rows = spark.createDataFrame([(value,) for value in values], "value int")
    found = rows.select("value", score("value", cut_points(rows, "value", len(values)))).collect()
    lowest = [-1 if value is None else value for value in values]
    expected = [(value, 1 + 5 * sum(other < low for other in lowest) // len(values)) for value, low in zip(values, lowest, strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_spelling_keeps_other_letters_apart():
    same = ["Зоя  Йод", " зоя йод", "ЗОЯ ЙОД\t"]
    assert len({spellings.plain_spelling(text) for text in same}) == 1
    assert spellings.plain_spelling("Семён") != spellings.plain_spelling("Семен")
    assert spellings.plain_spelling("Cон") != spellings.plain_spelling("Сон")  # Latin C, Cyrillic С
