"""Rebuilding the star from nothing, as if every day's sources had been loaded in turn.

A backfill of years would take a thousand loads, one after the other. But what a load leaves of a member or
a fact depends only on the records that have its key, so each is followed through all of its days by itself,
and all at once: the result has the values, stamps and ids that the loads would have given, in one pass
over the history of the records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.operators.keys import assign_dense_ids
from loomstar.plans import load
from loomstar.plans.members import versions_of
from loomstar.plans.nightly import DIMENSIONS, Dimension
from loomstar.schemas import FACT_MATCH_KEY, STAR_SCHEMAS
from loomstar.sources.tables import Star, read_star, write_star

FOLLOWED = ("product_id long, craftsman_id long, customer_id long, order_created_date date, order_completion_date date, "
            "order_status string, first_day date, last_change date")


class Version(tuple):
    """A version of a fact as (rank, its last day); the one that a load prefers comes first."""

    def __lt__(self, other):
        return self[0] > other[0]


def stamp_of(day: str, load_time: dt.time) -> Column:
    return F.to_timestamp_ntz(F.concat_ws(" ", F.col(day).cast("string"), F.lit(load_time.isoformat())))


def replayed_members(history: DataFrame, dimension: Dimension, load_time: dt.time) -> DataFrame:
    """A dimension after the last load: latest attributes, stamped when they last changed, ids by first day, then key."""
    last = F.max_by(F.struct(*dimension.attributes, "valid_from"), "valid_from").alias("last")
    members = versions_of(history, dimension.key, dimension.attributes).groupBy(*dimension.key).agg(
        F.min("valid_from").alias("first_day"), last)
    numbered = assign_dense_ids(members.select(*dimension.key, "first_day", "last.*"), ["first_day", *dimension.key], dimension.id_col)
    return numbered.withColumn("load_dttm", stamp_of("valid_from", load_time)).select(STAR_SCHEMAS[dimension.table].fieldNames())


def follow_fact(versions: Iterable) -> tuple:
    """The last values of one fact, its first day and the day of its last change, from its versions by first day.

    On each day the load keeps the valid version with the latest completion date, then the largest order id and
    status, NULLs losing.
    """
    valid, now, first_day, changed = [], None, None, None
    for day, begun in groupby(versions, key=lambda row: row.valid_from):
        for row in begun:
            rank = [(value is not None, value) if value is not None else (False,)
                    for value in (row.order_completion_date, row.source_order_id, row.order_status)]
            heappush(valid, Version((rank, row.valid_to, (row.order_completion_date, row.order_status))))
        while valid[0][1] is not None and valid[0][1] <= day:
            heappop(valid)
        if now != valid[0][2]:
            now, changed = valid[0][2], day
        first_day = first_day or day
    return *now, first_day, changed


def replayed_facts(history: DataFrame, members: dict[str, DataFrame], load_time: dt.time) -> DataFrame:
    """The facts after the last load, stamped when they last changed, ids by first day, then match key."""
    versions = load.resolved_facts(history.where("order_created_date IS NOT NULL"), members["d_craftsman"], members["d_customer"],
                                   members["d_product"], also=("valid_from", "valid_to"))

    def followed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for frame in frames:
                yield from frame.astype(object).where(frame.notna(), None).itertuples(index=False)

        found = []
        for key, own in groupby(rows(), key=lambda row: row[:4]):
            found.append((*key, *follow_fact(own)))
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=names)
                found = []
        if found:
            yield pd.DataFrame(found, columns=names)

    names = [field.split()[0] for field in FOLLOWED.split(", ")]
    facts = (versions.repartition(*FACT_MATCH_KEY).sortWithinPartitions(*FACT_MATCH_KEY, "valid_from").mapInPandas(followed, FOLLOWED))
    numbered = assign_dense_ids(facts, ["first_day", *FACT_MATCH_KEY], "order_id")
    return numbered.withColumn("load_dttm", stamp_of("last_change", load_time)).select(STAR_SCHEMAS["f_order"].fieldNames())


def replay_daily_loads(spark: SparkSession, history: DataFrame, out_dir: str, load_time: dt.time = dt.time(3)) -> Star:
    """Write the star that loading every day of ``history`` at ``load_time`` would have built, and return it.

    ``history`` holds order records with their days of validity (``plans.history``) and should be a stored table.
    """
    # Later versions of an order say nothing new of its members.
    members = {d.table: replayed_members(history.where("is_first"), d, load_time) for d in DIMENSIONS}
    write_star(Star(replayed_facts(history, members, load_time), members["d_customer"], members["d_craftsman"], members["d_product"]), out_dir)
    return read_star(spark, out_dir)
