"""Connected components on chains, stars and random graphs."""

import random

from filmpulse.llm.components import connected_components


def plain(edges):
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return {n: g for n, g in group.items() if n != g}


def test_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    order = rng.sample(range(100), 100)
    chain = list(zip(order, order[1:]))
    star = [(500, i) for i in range(300, 420)]
    loose = [(rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(120)]
    edges = chain + star + loose + [(7, 7), star[0], star[0][::-1]]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == plain(edges)
    assert len(got) == len({r["node"] for r in got})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(None, 1), (2, 2)], "a long, b long")).count() == 0
