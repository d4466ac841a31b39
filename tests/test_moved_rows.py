"""Steps that look at every order record must not move whole records between tasks."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loomstar import jobs
from loomstar.operators.keys import key_hashes, maybe_among, surely_not_among
from loomstar.plans import load
from loomstar.plans.reconcile import traced_records
from loomstar.plans.stages import status_stays
from loomstar.schemas import ORDER_RECORD, STAR_SCHEMAS
from loomstar.sources.conform import without_repeats
from loomstar.sources.tables import Star, read_sources

DAY, STAMP = dt.date(2024, 5, 1), dt.datetime(2024, 6, 1)


def record(order_id, customer="Ann", address="A", price=5, craftsman="Bo"):
    """An order record with people made up for the test."""
    return (order_id, DAY, None, "created", 1, craftsman, "B", None, "bo@x", 1, "cup", "blue", "cups", Decimal(price), 1, customer, address,
            None, "ann@x")


@pytest.fixture()
def star(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, STAR_SCHEMAS[name])

    return Star(table("f_order", [(70, 50, 30, 10, DAY, None, "created", STAMP), (71, 51, 30, 11, DAY, None, "created", STAMP)]),
                table("d_customer", [(10, "Ann", "A", None, "ann@x", STAMP), (11, "Eve", "A", None, "ann@x", STAMP)]),
                table("d_craftsman", [(30, "Bo", "B", None, "bo@x", STAMP)]),
                table("d_product", [(50, "cup", "blue", "cups", Decimal(5), STAMP), (51, "cup", "blue", "cups", Decimal(6), STAMP)]))


def moved_columns(df, capsys) -> str:
    """What the plan deals rows out by."""
    capsys.readouterr()
    df.explain()
    return " ".join(line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line)


def staged(spark, *rows):
    return spark.createDataFrame(list(rows), ORDER_RECORD)


def test_facts_find_their_ids_without_moving_names(spark, star, capsys):
    records = staged(spark, record(1), record(2, customer=None), record(3, customer="Eve", price=6), record(4, customer="new"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = load.resolved_facts(records, star.d_craftsman, star.d_customer, star.d_product)
        assert "_name" not in moved_columns(facts, capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    slow = load.staged_facts(load.resolve_records(records, star.d_craftsman, star.d_customer, star.d_product))
    assert sorted(facts.collect()) == sorted(slow.collect()) and facts.count() == 2


def test_double_counted_orders_are_found_without_moving_texts(spark, star, capsys):
    records = staged(spark, record(1), record(2, price=6), record(3, customer="Eve", price=6), record(4, customer="Eve", price=7))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = load.double_counted_orders(records, star)
        assert "product_name" not in moved_columns(found, capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r[0], r[1], int(r[2]), int(r[3])) for r in found.collect()) == [(2, 70, 6, 5), (4, 71, 7, 6)]


def test_only_records_with_a_contested_key_can_be_refused(spark):
    records = staged(spark, record(1, address="old"), record(2, address="A"), record(3, customer="Eve"), record(4, customer=None))
    refused = load.customer_rejects(records, load.candidate_customers(records))
    assert sorted((r.order_id, r.reason) for r in refused.collect()) == [(1, "repeated_key"), (4, "null_key")]


def test_records_with_the_winning_version_are_not_moved_to_find_refused_ones(spark, capsys):
    records = staged(spark, record(1, address=None), record(2, address="A"), record(3, address="A"), record(4, address="B"))
    refused = load.customer_rejects(records, load.candidate_customers(records))
    capsys.readouterr()
    refused.explain()
    assert "hash(customer_name, customer_email, customer_address" in re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert sorted(r.order_id for r in refused.collect()) == [1, 2, 3]


def test_facts_keep_their_days_while_finding_ids(spark, star):
    versions = staged(spark, record(1), record(2, customer="new")).withColumn("valid_from", F.lit(DAY))
    facts = load.resolved_facts(versions, star.d_craftsman, star.d_customer, star.d_product, also=("valid_from",))
    assert [(r.customer_id, r.source_order_id, r.valid_from) for r in facts.collect()] == [(10, 1, DAY)]


def test_staged_records_are_stored_small(spark, data_dir, scratch):
    staged = load.stage_to(spark, read_sources(spark, f"{data_dir}/sf0.001"), scratch)
    assert all(file.endswith(".zstd.parquet") for file in staged.inputFiles())


def test_repeats_go_but_other_versions_and_missing_ids_stay(spark):
    records = staged(spark, record(1), record(1), record(1, price=6), record(2), record(None), record(None))
    assert sorted(str(r.order_id) for r in without_repeats(records).collect()) == ["1", "1", "2", "None"]


def test_hashes_split_rows_in_two(spark):
    rows = spark.range(100)
    hashes = key_hashes(spark.range(5), ["id"])
    inside, outside = maybe_among(rows, hashes, ["id"]), surely_not_among(rows, hashes, ["id"])
    assert {r.id for r in inside.collect()} >= set(range(5)) and inside.count() + outside.count() == 100


def test_ranks_order_records_like_their_columns(spark):
    days = [None, dt.date(1, 1, 1), DAY, dt.date(2024, 5, 2), dt.date(9999, 12, 31)]
    expected = [(day, order_id) for day in days for order_id in (None, -2**63, -1, 0, 5, 2**63 - 1)]
    records = spark.createDataFrame(expected[::-1], "order_created_date date, order_id long")
    assert [tuple(row) for row in records.orderBy(load.record_rank()).collect()] == expected


def test_versions_of_members_are_found_without_sorting_records(spark, capsys):
    capsys.readouterr()
    load.candidate_customers(staged(spark, record(1))).explain()
    below = capsys.readouterr().out.split("Exchange")[-1]
    assert "HashAggregate" in below and "Sort" not in below


def test_ids_are_found_without_sorting_facts(spark, star, capsys, monkeypatch):
    monkeypatch.setattr("loomstar.operators.keys.BROADCAST_IDS", 0)
    facts = load.resolved_facts(staged(spark, record(1), record(2, customer="new")), star.d_craftsman, star.d_customer, star.d_product)
    capsys.readouterr()
    facts.explain()
    assert "Sort" not in capsys.readouterr().out
    assert [r.customer_id for r in facts.collect()] == [10]


def test_orders_are_traced_without_moving_names(spark, data_dir, star, capsys):
    assert "_name" not in moved_columns(traced_records(read_sources(spark, f"{data_dir}/sf0.001"), star), capsys)


def test_stays_need_one_sort(spark, capsys):
    days = [(day, status) for day, status in enumerate(["created", "created", "delivery", "created", None, "done"], start=1)]
    extracts = spark.createDataFrame([("s3_orders", 7, dt.date(2024, 5, day), None, status) for day, status in days],
                                     "source_table string, order_id long, extract_date date, order_completion_date date, order_status string")
    stays = status_stays(extracts)
    capsys.readouterr()
    stays.explain()
    assert capsys.readouterr().out.count("- Sort [") == 1
    assert [(r.order_status, r.days, r.first_time) for r in stays.collect() if r.order_status] == [
        ("created", 2, True), ("delivery", 1, True), ("created", 1, False), ("done", None, True)]


def test_staged_facts_are_written_before_they_are_compared(spark, data_dir):
    files = jobs.order_status_changes(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and not any("s1_craft_market_wide" in file for file in files)
