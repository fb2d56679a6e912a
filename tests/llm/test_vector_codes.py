import random

import numpy as np
import pytest

from countertrends.llm.metric_tree import MetricTree
from countertrends.llm.vector_codes import encode_vectors, finite_vectors, learn_codebooks
from rows import by_id


@pytest.mark.parametrize("spread", [2, 40, 2**27])
def test_tree_finds_the_lowest_of_the_nearest_points(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (200, 4))
    queries = np.concatenate((rng.integers(-spread, spread, (300, 4)), points))
    squares = np.square(queries[:, None] - points[None]).sum(axis=2)
    index, squared = MetricTree(points).nearest(queries)
    assert (index == squares.argmin(axis=1)).all() and (squared == squares.min(axis=1)).all()


def brute_force(vectors, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    whole = [[int(np.floor(x * 1024)) for x in v] for v in vectors]
    size = len(whole[0]) // parts
    codes, errors = [[] for _ in whole], [0] * len(whole)
    for p in range(parts):
        cut = [v[p * size:(p + 1) * size] for v in whole]
        book = cut[:entries]
        for r in range(rounds + 1):
            near = [min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book)) for x in cut]
            if r < rounds:
                members = [[x for x, (_, i) in zip(cut, near) if i == j] for j in range(len(book))]
                book = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
        for i, (square, entry) in enumerate(near):
            codes[i].append(entry)
            errors[i] += square
    return codes, errors


def test_codes_equal_brute_force(spark):
    rng = random.Random(4)
    vectors = [[rng.choice([-0.5, -0.001, 0.25, 1.0]) + rng.random() / 100 for _ in range(8)] for _ in range(60)] + [[0.125] * 8] * 40
    odd = [(None, 1), ([0.1] * 7 + [None], 2), ([float("nan")] * 8, 3), ([float("-inf")] + [0.0] * 7, 3)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(-i, v, 1) for v, i in odd]
    random.Random(1).shuffle(rows)
    table = finite_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, codes int").drop("codes"))
    found = by_id(encode_vectors(table, learn_codebooks(table, entries=32, rounds=3)), "vec_id")
    codes, errors = brute_force(np.float32(vectors).astype(float).tolist(), 4, 32, 3)
    assert {i: (r.codes, r.error) for i, r in found.items()} == {i: (codes[i], errors[i]) for i in range(100)}


def test_empty_table_other_lengths_and_huge_components(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    none = finite_vectors(spark.createDataFrame([], schema), carry=("label",))
    assert encode_vectors(none, learn_codebooks(none)).collect() == []
    rows = [(1, [0.0] * 4, 1), (1, [0.0] * 4, 1), (None, [3e38] * 4, None), (3, [0.0] * 8, 1), (4, [], 2)]
    table = finite_vectors(spark.createDataFrame(rows, schema), carry=("label",))
    found = sorted((str(r.vec_id), r.codes, r.error) for r in encode_vectors(table, learn_codebooks(table)).collect())
    assert found == [("1", [0] * 4, 0)] * 2 + [("3", None, None), ("4", None, None), ("None", [2] * 4, 0)]
