import random

from quarry.operators.graph import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        x, y = sorted((find(a), find(b)))
        parent[y] = x
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    dice = random.Random(5)
    pairs = [(dice.randrange(400), dice.randrange(400)) for _ in range(230)] + [(500, 500)]
    got = connected_components(spark, spark.createDataFrame([*pairs, (None, 3)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == union_find(pairs)


def test_components_of_no_edges(spark):
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
