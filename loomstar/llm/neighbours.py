"""Nearest neighbours by cosine, through a graph built by neighbour descent.

Each vector keeps a list of its nearest others found so far. A first list comes from trees that halve
the vectors again and again along random directions: those in one leaf are compared. The halves are
measured on a sample, so that groups of nearly equal vectors are told apart as finely as any others. Then
neighbours of neighbours are compared: every vector brings some that it lists and some that list it
together, and each of them learns of better ones, round after round until few lists change. A query starts
from its own list and walks the graph, along links in both directions: it visits the lists of the best
vectors it knows until none of them is new.

Equal vectors are one node of the graph, so a vector that very many rows share is no
burden; its smallest ids stand for it in results. Vectors that are null, zero or hold null
or non-finite components take no part, nor do those of a rarer length. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.session import stored

EDGE = "a long, b long, likeness float"


def units(column: pd.Series) -> np.ndarray:
    """Unit vectors, stored as bytes, as rows."""
    return np.frombuffer(b"".join(column), np.float32).reshape(len(column), -1)


def best(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` most alike ``b`` of each ``a``, each once."""
    once = edges.repartition("a").groupBy("a", "b").agg(F.max("likeness").alias("likeness"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("likeness"), "b"))
    return once.withColumn("_place", place).where(F.col("_place") <= keep).drop("_place")


def top_of_rows(likeness: np.ndarray, keep: int) -> np.ndarray:
    """Column numbers of the ``keep`` largest entries in the last axis."""
    return np.argpartition(-likeness, min(keep, likeness.shape[-1]) - 1, axis=-1)[..., :keep]


class HalvingTree:
    """Halves vectors ``depth`` times along random directions, at medians that a sample gives."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int, least_rows: int = 16):
        self.directions = np.random.default_rng(seed).standard_normal((depth, sample.shape[1])).astype(np.float32)
        self.cuts = []
        rows = {0: np.arange(len(sample))}
        for direction in self.directions:
            places, below = sample @ direction, {}
            cuts = np.zeros(len(rows), np.float32)
            for leaf, own in rows.items():
                cuts[leaf] = np.median(places[own])
                right = places[own] > cuts[leaf]
                # Where the sample runs out, the last half with enough rows speaks for the finer ones.
                for side, part in enumerate((own[~right], own[right])):
                    below[2 * leaf + side] = part if len(part) >= least_rows else own
            self.cuts.append(cuts)
            rows = below

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int64)
        for direction, cuts in zip(self.directions, self.cuts, strict=True):
            leaf = 2 * leaf + (vectors @ direction > cuts[leaf])
        return leaf


def compare_leaves(nodes: DataFrame, keep: int, trees: int, block: int, sample_rows: int = 1 << 15) -> DataFrame:
    """Edges from each node to the most alike ones in its leaf of several trees.

    The trees are fitted on ``sample_rows`` nodes at most, those that come first by a hash of their id. A leaf has
    between half a ``block`` and one of nodes, more or less, and is cut where it has more than two.
    """
    depth = max(int(np.ceil(np.log2(max(nodes.count(), 1) / block))), 0)
    sample = nodes.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("unit").toPandas()["unit"]
    forest = [HalvingTree(units(sample), depth, seed) for seed in range(trees)] if len(sample) else []

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = units(frame["unit"])
            for turn, tree in enumerate(forest):
                yield frame.assign(turn=turn, leaf=tree.leaves(vectors))

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for part in np.array_split(np.arange(len(rows)), -(-len(rows) // (2 * block))):
            ids, vectors = rows["id"].to_numpy()[part], units(rows["unit"].iloc[part])
            if len(ids) > 1:
                likeness = vectors @ vectors.T
                np.fill_diagonal(likeness, -9)
                top = top_of_rows(likeness, min(keep, len(ids) - 1))
                found.append(pd.DataFrame({"a": np.repeat(ids, top.shape[1]), "b": ids[top].ravel(),
                                           "likeness": np.take_along_axis(likeness, top, 1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "likeness": []})

    spread = nodes.mapInPandas(placed, "id long, unit binary, turn int, leaf long")
    return spread.groupBy("turn", "leaf").applyInPandas(edges, EDGE)


def some_links(links: DataFrame, at: str, keep: int) -> DataFrame:
    """At most ``keep`` links of each node ``at``: new ones first, then by chance."""
    place = F.row_number().over(Window.partitionBy(at).orderBy(F.desc("fresh"), F.xxhash64("a", "b"), "a", "b"))
    return links.withColumn("_place", place).where(F.col("_place") <= keep)


def compare_neighbours(graph: DataFrame, nodes: DataFrame, meet: int, learn: int = 5) -> DataFrame:
    """One round of descent: better edges among those that a common neighbour brings together.

    Each node brings ``meet`` that it lists together with as many that list it. ``graph`` marks edges of
    the last round as ``fresh``.
    """
    worst = graph.groupBy(F.col("a").alias("id")).agg(F.min("likeness").alias("worst"))
    met = (some_links(graph, "a", meet).select(F.col("a").alias("at"), F.col("b").alias("id"))
           .union(some_links(graph, "b", meet).select(F.col("b").alias("at"), F.col("a").alias("id"))).distinct()
           .join(nodes.join(worst, "id"), "id")
           .groupBy("at").agg(F.collect_list(F.struct("id", "unit", "worst")).alias("met"))
           .select(F.col("met.id").alias("id"), F.col("met.unit").alias("unit"), F.col("met.worst").alias("worst")))

    def introduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, rows in frame.groupby(frame["id"].map(len)):
                for at in range(0, len(rows), 500):
                    yield from introduce(rows[at:at + 500])

    def introduce(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, worst = np.stack(rows["id"]), np.stack(rows["worst"])
        n, size = ids.shape
        vectors = units([unit for several in rows["unit"] for unit in several]).reshape(n, size, -1)
        likeness = vectors @ vectors.transpose(0, 2, 1)
        likeness[:, range(size), range(size)] = -9
        likeness[likeness <= worst[:, :, None]] = -9
        top = top_of_rows(likeness, learn)
        values = np.take_along_axis(likeness, top, 2)
        row, a, place = np.nonzero(values > -9)
        yield pd.DataFrame({"a": ids[row, a], "b": ids[row, top[row, a, place]], "likeness": values[row, a, place]})

    return met.mapInPandas(introduced, EDGE)


def build_graph(nodes: DataFrame, keep: int, trees: int, block: int, meet: int, settled: float = 0.05, most_rounds: int = 12) -> DataFrame:
    """The neighbour graph: descends until a round changes less than the part ``settled`` of all edges."""
    graph = stored(best(compare_leaves(nodes, keep, trees, block), keep).withColumn("fresh", F.lit(True)), "graph")
    for _ in range(most_rounds):
        found = best(graph.select("a", "b", "likeness").union(compare_neighbours(graph, nodes, meet)), keep)
        known = graph.select("a", "b", F.lit(False).alias("_known"))
        graph = stored(found.join(known, ["a", "b"], "left").select("a", "b", "likeness", F.col("_known").isNull().alias("fresh")), "graph")
        if graph.select(F.coalesce(F.avg(F.col("fresh").cast("int")), F.lit(0.0))).first()[0] < settled:
            break
    return graph


def score_pairs(pairs: DataFrame, nodes: DataFrame, asking: DataFrame, slice_rows: int) -> DataFrame:
    """``pairs`` (a, b) with the likeness of query ``a`` and node ``b``.

    Nodes lie in slices of about ``slice_rows``; a query's vector goes once to each slice that it asks.
    """
    slices = F.pmod(F.xxhash64("b"), F.lit(-(-max(nodes.count(), 1) // slice_rows))).alias("slice")
    asked = pairs.groupBy("a", slices).agg(F.collect_list("b").alias("b")).join(asking, "a")
    held = nodes.select(F.col("id").alias("b"), "unit").select("b", "unit", slices)

    def scored(asks: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asks.empty:
            return pd.DataFrame({"a": [], "b": [], "likeness": []})
        held = held.sort_values("b")
        ids, vectors, queries = held["b"].to_numpy(), units(held["unit"]), units(asks["asking"])
        parts = [vectors[np.searchsorted(ids, b)] @ query for b, query in zip(asks["b"], queries, strict=True)]
        return pd.DataFrame({"a": np.repeat(asks["a"].to_numpy(), asks["b"].map(len)), "b": np.concatenate(asks["b"].to_numpy()),
                             "likeness": np.concatenate(parts)})

    return asked.groupBy("slice").cogroup(held.groupBy("slice")).applyInPandas(scored, EDGE)


def walk_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, width: int, keep: int, slice_rows: int = 5000) -> DataFrame:
    """For each node in ``queries`` (id) the ``width`` most alike nodes that a greedy walk from its own list finds."""
    back = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("likeness"), "a"))
    steps = stored(graph.select("a", "b").union(graph.withColumn("_place", back).where(F.col("_place") <= keep).select("b", "a"))
                   .groupBy(F.col("a").alias("b")).agg(F.collect_set("b").alias("next")), "steps")
    asking = stored(queries.join(nodes, "id").select(F.col("id").alias("a"), F.col("unit").alias("asking")), "queries")
    known = stored(graph.select("a", "b", "likeness").join(queries, graph["a"] == queries["id"], "left_semi")
                   .withColumn("visited", F.lit(False)), "walk")
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("likeness"), "b"))
    while known.where("NOT visited").limit(1).count():
        reached = (known.where("NOT visited").join(steps, "b").select("a", F.explode("next").alias("b")).where("a != b").distinct()
                   .join(known, ["a", "b"], "left_anti"))
        scored = score_pairs(reached, nodes, asking, slice_rows).withColumn("visited", F.lit(False))
        known = stored(known.withColumn("visited", F.lit(True)).union(scored)
                       .withColumn("_place", place).where(F.col("_place") <= width).drop("_place"), "walk")
    return known


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays in double precision."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, p: s + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 5, keep: int = 30, trees: int = 6,
                       block: int = 4000, meet: int = 8, width: int = 200) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows found for each row of ``vectors`` with ``is_query``.

    ``score`` is the exact cosine; ties go to the smaller vec_id. ``keep`` is the length of a node's
    list, ``meet`` how many of its ends a node brings together in a round of descent, and ``width`` how many
    nodes a query keeps in view. All of these are compared exactly in the end.
    """
    sound = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound.where(F.size("embedding") == (usual["n"] if usual else 0))
    same = Window.partitionBy(F.xxhash64("embedding"), F.xxhash64("embedding", F.lit(1)))
    rows = stored(sound.withColumn("place", F.row_number().over(same.orderBy("vec_id")))
                  .where(F.col("place") <= nearest + 1).withColumn("id", F.min("vec_id").over(same)), "vectors")

    @F.pandas_udf("binary")
    def unit(arrays: pd.Series) -> pd.Series:
        stacked = np.stack(arrays).astype(np.float64)
        stacked /= np.abs(stacked).max(axis=1, keepdims=True)
        stacked /= np.linalg.norm(stacked, axis=1, keepdims=True)
        return pd.Series([row.tobytes() for row in stacked.astype(np.float32)])

    nodes = stored(rows.where("place = 1").select("id", unit("embedding").alias("unit")), "units")
    graph = build_graph(nodes, keep, trees, block, meet)
    asks = hashed_queries(sound, rows)
    seen = walk_graph(graph, nodes, asks.select("id").distinct(), width, keep)
    near = seen.select(F.col("a").alias("id"), F.col("b").alias("other"))
    near = near.union(asks.select("id", F.col("id").alias("other")).distinct())
    others = rows.select(F.col("id").alias("other"), "vec_id", F.col("embedding").alias("found"))
    scored = (asks.join(near, "id").join(others, "other").where("vec_id != query_id")
              .select("query_id", "vec_id", cosine(F.col("embedding"), F.col("found")).alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def hashed_queries(sound: DataFrame, rows: DataFrame) -> DataFrame:
    """(query_id, embedding, id): each asking row with the node of its vector."""
    keys = [F.xxhash64("embedding").alias("h1"), F.xxhash64("embedding", F.lit(1)).alias("h2")]
    nodes = rows.where("place = 1").select("id", *keys)
    return stored(sound.where("asks").select(F.col("vec_id").alias("query_id"), "embedding", *keys)
                  .join(nodes, ["h1", "h2"]).drop("h1", "h2"), "asking")
