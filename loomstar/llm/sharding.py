"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Shards own many points of a ring, and a document belongs to the next point
clockwise from the hash of its doc_id. No shard takes more than its share: what it
cannot hold goes on clockwise to the next point whose shard has room. With shares
that add up to the number of rows, all shards end up equally large, and when a shard
is added most rows stay where they are.

The ring is divided into equal sectors. Only the number of documents in each sector
decides how many overflow and where to, so the walk around the ring is the same small
work for any table. Documents find their place by their rank within their sector.

Texts may be null or empty. Rows without doc_id and repeated rows are dealt like any
others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import deque

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.llm.ranking import place_by_rank

SECTOR_BITS = 14


def ring_points(shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """(sector, shard) of all points, clockwise. A shard's points do not depend on the number of shards."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{point}") >> (64 - SECTOR_BITS), shard)
                  for shard in range(shards) for point in range(points_per_shard))


def fill_ring(sectors: dict[int, int], shards: int, points_per_shard: int,
              slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Rows (sector, rank_from, rank_to, shard, first_slot) that place every document of ``sectors``.

    A shard holds at most its equal share of all documents, times 1 + ``slack``.
    """
    total = sum(sectors.values())
    points = ring_points(shards, points_per_shard)
    held = [0] * shards
    room = [int((total // shards + (shard < total % shards)) * (1 + slack)) for shard in range(shards)]
    waiting = sorted((sector, 0, count) for sector, count in sectors.items())
    own: list[list[tuple[int, int, int]]] = [[] for _ in points]
    at = 0
    for group in waiting:
        while at < len(points) and points[at][0] < group[0]:
            at += 1
        own[at % len(points)].append(group)
    plan = []

    def take(group: tuple[int, int, int], shard: int) -> tuple[int, int, int] | None:
        """Put what fits of ``group`` into ``shard`` and return the rest."""
        sector, start, end = group
        count = min(end - start, room[shard] - held[shard])
        if count:
            plan.append((sector, start, start + count, shard, held[shard]))
            held[shard] += count
        return (sector, start + count, end) if start + count < end else None

    overflow = [[rest for group in groups if (rest := take(group, shard))]
                for groups, (_, shard) in zip(own, points, strict=True)]
    moving: deque[tuple[int, int, int]] = deque()
    for here, (_, shard) in zip(overflow + [[]] * len(points), points * 2, strict=True):
        while moving and held[shard] < room[shard]:
            if rest := take(moving.popleft(), shard):
                moving.appendleft(rest)
        moving.extend(here)
    return plan


def deal_into_shards(docs: DataFrame, shards: int = 16, points_per_shard: int = 128, slack: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Columns of these names that ``docs`` has already are replaced.

    The numbers of rows of any two shards differ by one at most if ``slack`` is 0; else they may
    exceed the mean by that part, and fewer documents overflow. ``docs`` is read twice and must give
    the same rows both times; leave out columns that need not travel.
    """
    position = F.xxhash64("doc_id")
    docs = docs.drop("shard", "slot")
    placed = docs.withColumn("_sector", F.shiftrightunsigned(position, 64 - SECTOR_BITS).cast("int"))
    counts = {row["_sector"]: row["count"] for row in placed.groupBy("_sector").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        fill_ring(counts, shards, points_per_shard, slack),
        "_sector int, rank_from long, rank_to long, shard int, first_slot long")
    within = Window.partitionBy("_sector").orderBy(position, "doc_id")
    ranked = placed.withColumn("_rank", F.row_number().over(within).cast("long") - 1)
    return (place_by_rank(ranked, plan, "_sector", "_rank")
            .withColumn("slot", F.expr("first_slot + _rank - rank_from"))
            .select(*docs.columns, "shard", "slot"))
