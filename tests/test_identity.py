"""Identity linking against a brute-force union-find, on rows built here."""

from loomstar.operators.graph import connected_components, with_group_size


def _brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    nodes = list(range(1, 41))
    # A long chain (1-2-...-12), a star around 20, a pair, and isolated nodes.
    edges = [(i, f"c{i}") for i in range(1, 12)] + [(i + 1, f"c{i}") for i in range(1, 12)]
    edges += [(20, "hub"), (21, "hub"), (22, "hub"), (23, "hub"), (30, "p"), (31, "p"), (31, "p")]
    got = with_group_size(connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, key string")))
    result = {r.node: (r.label, r.group_size) for r in got.collect()}
    assert result == _brute_force(nodes, edges)
