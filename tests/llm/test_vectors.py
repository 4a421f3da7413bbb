"""Near copies of vectors against all pairs."""

import random

import numpy as np

from plushmetrics.llm.vectors import group_near_vectors


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    rows = [(centres[i % 20] + rng.normal(size=24) * 0.15).tolist() for i in range(300)]
    rows += rows[:30] + [(3 * np.array(rows[0])).tolist()]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    vectors = np.array(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = linked.copy()
    for _ in range(9):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    expected = {i: (int(linked[i].sum()) - 1, int(np.argmax(reach[i]))) for i in range(len(rows))}
    expected |= {len(rows) + k: (0, len(rows) + k) for k in range(len(odd))}
    order = list(enumerate(rows + odd))
    random.Random(1).shuffle(order)
    found = group_near_vectors(spark.createDataFrame([(i, v, 1) for i, v in order], "vec_id long, embedding array<double>, n_links int"), tables=16)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
    assert group_near_vectors(found.selectExpr("vec_id", "cast(null as array<float>) embedding").limit(0)).count() == 0
