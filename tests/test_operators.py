"""Operators on small rows built here, including odd ones (NULLs, ties, repeats)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loomstar.operators.aggregates import most_frequent_ids, most_frequent_text, report_measures
from loomstar.operators.keys import assign_dense_ids


def test_most_frequent_text_ties_nulls_and_case(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (1, None),   # NULL wins outright
            (2, "b"), (2, "a"), (2, None),              # tie of three: smallest real value
            (3, "Керамика"), (3, "керамика"),            # case matters, code-point order
            (4, None)]
    df = spark.createDataFrame(rows, "k int, t string").repartition(3)
    got = dict(df.groupBy("k").agg(most_frequent_text("t").alias("m")).collect())
    assert got == {1: None, 2: "a", 3: "Керамика", 4: None}


def test_most_frequent_id_prefers_smallest_on_ties(spark):
    df = spark.createDataFrame([(1, 30), (1, 20), (1, 30), (1, 20), (2, 5)], "k int, v long").repartition(2)
    assert dict(most_frequent_ids(df, ["k"], "v", "m").collect()) == {1: 20, 2: 5}


def _lines(spark, prices, statuses=None, diffs=None):
    n = len(prices)
    statuses = statuses or ["done"] * n
    diffs = diffs or [None] * n
    rows = [(i, 1, "2022-01", p if p is None else Decimal(p), "t", 7, s, d)
            for i, (p, s, d) in enumerate(zip(prices, statuses, diffs))]
    return spark.createDataFrame(
        rows, "order_id long, customer_id long, report_period string, product_price decimal(15,2), "
              "product_type string, craftsman_id long, order_status string, diff_days int")


def test_average_rounds_once(spark):
    # 5,000 prices of 0.01 and 5,001 of 0.00: the true mean is 0.0049995..., so 0.00.
    lines = _lines(spark, ["0.01"] * 5000 + ["0.00"] * 5001)
    row = report_measures(lines, ["customer_id", "report_period"]).first()
    assert row.avg_price_order == Decimal("0.00")
    assert row.customer_money_spend == Decimal("50.00")
    assert row.platform_money == Decimal("5.00")


def test_null_prices_and_statuses(spark):
    lines = _lines(spark, [None, "10.05", "20.00"], ["DONE", None, "cancelled"], [3, None, -2])
    row = report_measures(lines, ["customer_id", "report_period"]).first()
    assert row.customer_money_spend == Decimal("30.05")
    assert row.platform_money == Decimal("3.01")          # 3.005 rounds half up
    assert row.avg_price_order == Decimal("15.03")        # 15.025 rounds half up
    assert row.count_order == 3
    assert row.count_order_done == 0                      # 'DONE' is not 'done'
    assert row.count_order_not_done == 2                  # NULL counts nowhere, 'cancelled' counts
    assert row.median_time_order_completed == Decimal("0.5")  # median of 3 and -2


def test_all_null_prices_give_null_money(spark):
    row = report_measures(_lines(spark, [None, None]), ["customer_id", "report_period"]).first()
    assert row.customer_money_spend is None and row.avg_price_order is None


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_ids_equal_row_number_for_any_partitioning(spark, partitions):
    base = spark.range(0, 3000).select((F.col("id") * 7919 % 3000).alias("k"), (F.col("id") % 13).alias("g"))
    df = base.repartition(partitions)
    got = assign_dense_ids(df, ["g", "k"], "rid", base=100, num_partitions=partitions)
    expected = base.withColumn("rid", F.row_number().over(Window.orderBy("g", "k")) + 100)
    assert got.exceptAll(expected).count() == 0 and got.count() == 3000


def _dim(spark, rows):
    return spark.createDataFrame(rows, "member_id long, name string, email string, address string, "
                                       "load_dttm timestamp_ntz")
