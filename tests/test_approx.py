"""Approximate answers against exact ones, within the errors they promise, and the sample's size."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from loomstar import jobs


def within_rank(value, ordered, share, slack=0.01) -> bool:
    """Whether ``value`` stands where ``share`` of all values lie below it, give or take one value and ``slack``."""
    spare = 1 + slack * len(ordered)
    return bisect_left(ordered, value) - spare <= share * len(ordered) <= bisect_right(ordered, value) + spare


def by_month(rows, value):
    months = defaultdict(list)
    for row in rows:
        months[row["report_period"]].append(row[value])
    return {month: sorted(values) for month, values in months.items()}


def test_distinct_customers_within_two_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    exact = spark.read.parquet(f"{tables}/f_order.parquet").selectExpr(
        "date_format(order_created_date, 'yyyy-MM') AS report_period", "customer_id").distinct().collect()
    counts = Counter(row["report_period"] for row in exact)
    found = {r["report_period"]: r["n_customers_est"] for r in jobs.approx_distinct_customers_monthly(spark, tables).collect()}
    assert found.keys() == counts.keys()
    assert all(abs(found[month] - n) <= max(1, 0.02 * n) for month, n in counts.items())


def test_quantiles_within_their_rank_error(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    days = by_month(spark.read.parquet(f"{tables}/f_order.parquet").where("order_completion_date IS NOT NULL").selectExpr(
        "date_format(order_created_date, 'yyyy-MM') AS report_period",
        "datediff(order_completion_date, order_created_date) AS days").collect(), "days")
    medians = jobs.approx_median_completion_monthly(spark, tables).collect()
    assert {r["report_period"]: r["n_completed"] for r in medians} == {m: len(v) for m, v in days.items()}
    assert all(within_rank(r["p50_days"], days[r["report_period"]], 0.5)
               and within_rank(r["p90_days"], days[r["report_period"]], 0.9) for r in medians)
    spend = by_month(jobs.customer_monthly_measures(spark, tables).where(
        "customer_money_spend IS NOT NULL").collect(), "customer_money_spend")
    quantiles = jobs.approx_spend_quantiles(spark, tables).collect()
    assert {r["report_period"] for r in quantiles} == spend.keys()
    assert all(within_rank(r[name], spend[r["report_period"]], share) for r in quantiles
               for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))


def test_heavy_craftsmen_are_all_found(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    counts = Counter(r[0] for r in spark.read.parquet(f"{tables}/f_order.parquet").select("craftsman_id").collect())
    total = sum(counts.values())
    found = {r["craftsman_id"] for r in jobs.approx_heavy_craftsmen(spark, tables).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= found <= {c for c, n in counts.items() if n > 0.005 * total}


def test_sample_has_its_share_and_repeats(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    total = spark.read.parquet(f"{tables}/f_order.parquet").count()
    first = {r["order_id"] for r in jobs.sample_orders_by_month(spark, tables).collect()}
    assert abs(len(first) - 0.01 * total) <= 5 * (0.01 * total) ** 0.5
    assert first == {r["order_id"] for r in jobs.sample_orders_by_month(spark, tables).repartition(3).collect()}
    assert first != {r["order_id"] for r in jobs.sample_orders_by_month(spark, tables, seed=8).collect()}
