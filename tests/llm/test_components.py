"""Connected components of links."""

import random

from starwright.llm.components import linked_components


def test_components_equal_a_search(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000), 300)
    links = list(zip(path, path[1:])) + [(5000, 5000 + i) for i in range(1, 60)] + [(7001, 7000), (7000, 7001), (8000, 8000)]
    links += [(rng.randrange(10_000, 10_200), rng.randrange(10_000, 10_200)) for _ in range(120)]
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        stack = [] if node in expected else [node]
        while stack:
            at = stack.pop()
            if at not in expected:
                expected[at] = node
                stack += near[at]
    frame = spark.createDataFrame(links, "src long, dst long")
    rows = linked_components(frame).collect()
    assert len(rows) == len(expected) and dict(rows) == expected
    assert linked_components(frame.where("false")).count() == 0
