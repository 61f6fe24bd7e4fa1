"""Sketched near duplicates against a comparison of all pairs, and the sketches' laws."""

import numpy as np

from ribbon.llm.set_sketches import joint_estimate, near_duplicate_groups, registers
from tests.llm.test_near_duplicates import SCHEMA, all_pairs, corpus


def sketch(elements):
    return registers(np.zeros(len(elements), np.int64), np.asarray(elements, np.uint64), 1)[0]


def test_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, width=3)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "A b c  d", "x"), (2, None, "x"), (3, "", "x")]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_shingles, r.component_id) for r in found) == [(0, 2), (0, 3), (2, 1), (2, 1), (2, 1)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketch_of_a_union_is_the_maximum():
    rng = np.random.default_rng(2)
    for n in (1, 3, 50, 5000):
        both = rng.integers(0, 1 << 48, 2 * n, dtype=np.uint64)
        assert np.array_equal(sketch(both), np.maximum(sketch(both[:n]), sketch(both[n:])))


def test_joint_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(4)
    errors = []
    for _ in range(200):
        shared, left, right = rng.integers(0, 1 << 48, 850, dtype=np.uint64), *rng.integers(0, 1 << 48, (2, 75), dtype=np.uint64)
        a, b = (sketch(np.concatenate([shared, own])).astype(int) for own in (left, right))
        estimate, _ = joint_estimate(np.array([925.0]), np.array([925.0]), np.array([(a > b).sum()]), np.array([(a < b).sum()]))
        errors.append(estimate[0] - 0.85)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05
