import os
import random

from rankworks.operators.components import connected_components


def test_components_of_chain_hub_and_islands(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    hub = [("h", f"x{i}") for i in range(50)]
    rows = chain[::-1] + hub + [("self", "self"), ("h", "x1"), (None, "lost")]
    got = dict(connected_components(spark.createDataFrame(rows, "a string, b string"), "a", "b").collect())
    assert {k: v for k, v in got.items() if k[0] == "c"} == {f"c{i:03}": "c000" for i in range(121)}
    assert {v for k, v in got.items() if k[0] in "hx"} == {"h"}
    assert got["self"] == "self" and "lost" not in got


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    least = {n: n for pair in pairs for n in pair}
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    assert dict(connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()) == least
