from __future__ import annotations

import math

import numpy as np
import pytest

from eventide.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def plain_negatives(rows: list[tuple], k: int = 5) -> set[tuple]:
    """The same rows from all products."""
    rows = [(i, np.array([math.floor(256 * float(np.float32(x))) for x in v], object), label) for i, v, label, *_ in rows]
    found = set()
    for anchor, v, label in [r for r in rows if r[0] % 10 == 0]:
        scored = sorted((-int(v @ w), i, other == label) for i, w, other in rows if i != anchor)
        for positive, i, _ in [s for s in scored if s[2]][:k]:
            near = [(n, j) for n, j, same in scored if not same and 80 * -positive <= 100 * -n <= 100 * -positive]
            found |= {(anchor, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(near[:k], 1)}
    return found


@pytest.fixture(scope="module")
def made_vectors() -> list[tuple]:
    """Invented vectors: clusters with wrong labels, many copies, longer and zero ones, and a label of two rows."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    rows = [(i, centres[i % 6] + rng.normal(scale=0.3, size=12), i % 6 if i % 7 else (i + 1) % 6) for i in range(400)]
    rows += [(i, centres[1] * (1 + i % 3), i % 4) for i in range(400, 600)]
    rows += [(600, np.zeros(12), 1), (610, centres[2], 77), (611, centres[2] * 2, 77), (620, -centres[3], 3)]
    return [(i, [float(x) for x in v], label, "x") for i, v, label in rows]


@pytest.mark.parametrize(("block", "bucket"), [(negatives.BLOCK, negatives.BUCKET), (90, 16)])
def test_negatives_equal_those_of_all_products(spark, made_vectors, monkeypatch, block, bucket):
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    df = spark.createDataFrame(made_vectors, SCHEMA)
    found = negatives.hard_negatives(df, df.where("vec_id % 10 = 0"), block=block)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_negatives(made_vectors)


def test_ranges_leave_out_rows_but_none_that_counts(monkeypatch):
    monkeypatch.setattr(negatives, "BUCKET", 100)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (2_000, 3)) * rng.integers(1, 9, (2_000, 1))
    index = negatives.LengthBuckets(vectors, np.arange(2_000), np.zeros(2_000, int))
    query = np.array([40, -30, 10])
    products = index.vectors @ query
    least = int(np.sort(products)[-50])
    found = np.concatenate(list(index.feasible(query, lambda: least)))
    assert set(np.flatnonzero(products >= least)) <= set(found.tolist())
    assert len(found) < 400


def test_unusable_rows_take_no_part(spark, made_vectors):
    v = made_vectors[0][1]
    # Invented faults: missing ids, labels and numbers, non-finite and huge ones, and another number of components.
    odd = [(None, v, 1, "x"), (9_000, v, None, "x"), (9_010, None, 1, "x"), (9_020, [*v[:-1], None], 1, "x"), (9_030, [*v[:-1], math.nan], 1, "x")]
    odd += [(9_040, [*v[:-1], math.inf], 1, "x"), (9_050, [1e30] * 12, 1, "x"), (9_060, v[:-1], 1, "x"), (9_070, [], 1, None)]
    df = spark.createDataFrame(made_vectors[:60] + odd, SCHEMA)
    found = {tuple(r) for r in negatives.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()}
    assert found == plain_negatives(made_vectors[:60])
    none = df.where("false")
    assert negatives.hard_negatives(none, none).count() == negatives.hard_negatives(df, none).count() == 0
