from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loomstar.llm.mixing import mix_sources, poisson_steps
from loomstar.llm.neighbours import nearest_neighbours
from loomstar.llm.sharding import deal_into_shards
from tests.llm.rows import documents, odd_documents


def test_shards_are_equal_and_few_rows_move(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    before, after = ({row["doc_id"]: (row["shard"], row["slot"]) for row in deal_into_shards(docs, n).collect()} for n in (16, 17))
    sizes = Counter(shard for shard, _ in before.values())
    assert len(before) == 5000 and len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert set(before.values()) == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}
    assert sum(before[k][0] != after[k][0] for k in before) < 0.35 * 5000
    assert deal_into_shards(odd_documents(spark), 4).count() == 11
    assert deal_into_shards(documents(spark, []).select("doc_id")).count() == 0


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") < 5000, "big").when(F.col("id") < 5900, "small").alias("source"))
    mixed = Counter(row["source"] for row in mix_sources(docs, {"big": 1.0, "small": 1.0}).collect())
    assert set(mixed) == {"big", "small"} and all(2700 < n < 3300 for n in mixed.values())
    assert None in {row["source"] for row in mix_sources(docs).collect()}
    steps = poisson_steps(2.0)
    assert abs(steps[0] - np.exp(-2)) < 1e-12 and abs(steps[2] - 5 * np.exp(-2)) < 1e-12
    docs = odd_documents(spark)
    odd = mix_sources(docs)
    assert odd.columns == docs.columns and set() < set(odd.collect()) <= set(docs.collect())
    assert mix_sources(documents(spark, [])).count() == 0


def test_neighbours_match_brute_force(spark):
    chance = np.random.default_rng(5)
    x = chance.standard_normal((600, 16)).round(3)
    x[100:160] = x[50]
    rows = [(k, v, "x") for k, v in enumerate(x.tolist())]
    rows += [(600, None, "x"), (650, [0.0] * 16, "x"), (700, [1.0, None] * 8, "x"), (750, [float("nan")] * 16, "x"), (None, x[0].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, block=100).collect()
    got = {(row["query_id"], row["rank"]): row["vec_id"] for row in found}
    assert {query for query, _ in got} == set(range(0, 600, 50))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        likeness = np.round(unit @ unit[query], 9)
        likeness[query] = -9
        best = np.lexsort((np.arange(600), -likeness))[:5].tolist()
        hits += len(set(best) & {got[query, rank] for rank in range(1, 6)})
    assert hits >= 54
    assert [got[50, rank] for rank in range(1, 6)] == [100, 101, 102, 103, 104]
    assert nearest_neighbours(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_neighbours_in_a_group_of_nearly_equal_vectors(spark):
    chance = np.random.default_rng(6)
    centre = chance.standard_normal(64)
    x = np.concatenate((centre * (1 + 0.01 * chance.standard_normal((3000, 64))), chance.standard_normal((3000, 64))))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 50 == 0, block=1000).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    likeness = x[::50] @ x.T
    likeness[range(120), range(0, 6000, 50)] = -9
    best = np.argsort(-likeness, axis=1)[:, :5]
    assert sum(len(found[50 * k] & set(row.tolist())) for k, row in enumerate(best)) > 0.97 * 600
