import random

from nixtamal.operators.graph import connected_components, linked_components


def plain_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def components_of(spark, pairs):
    return {r.node: r.component for r in linked_components(spark.createDataFrame(pairs, "a long, b long")).collect()}


def test_a_chain_of_a_thousand_links(spark):
    assert set(components_of(spark, [(i, i + 1) for i in range(1000)]).values()) == {0}


def test_random_graphs_hubs_and_loops(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    pairs += [(999, i) for i in range(500, 600)] + [(700, 700), (701, 702), (702, 701)]
    assert components_of(spark, pairs) == plain_components(pairs)


def test_no_links(spark):
    assert components_of(spark, []) == {}


def test_nodes_linked_by_shared_keys(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "node long")
    edges = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z"), (5, None), (6, None)], "node long, key string")
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
