"""Vector codes against a search of every entry in plain numpy."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from drivestat.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def coded(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], str]:
    kept = sorted(r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]))
    table = np.floor(np.array([r[1] for r in kept], dtype=np.float32).astype(float) * 256).astype(np.int64)
    table = table.reshape(len(kept), parts, -1)
    books = table[:entries].copy()

    def assign():
        apart = ((table[:, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for p in range(parts):
            for e in range(len(books)):
                if (held := nearest[:, p] == e).any():
                    books[e, p] = table[held, p].sum(axis=0) // held.sum()
    nearest, apart = assign()
    errors = apart.sum(axis=1)
    by_label = Counter()
    for row, error in zip(kept, errors):
        by_label[row[2]] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    return [(r[0], n.astype(np.uint8).tobytes(), int(e), by_label[r[2]]) for r, n, e in zip(kept, nearest, errors)], digest


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in clusters, with repeated, unusable and extreme ones."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 12))
    rows = [(i, (centres[i % 9] + draw.normal(size=12) / 9).tolist(), (i % 3) or None) for i in range(400)]
    rows += [(i, rows[7][1], 1) for i in range(400, 450)]
    rows += [(500, [0.0] * 12, 2), (501, [9_000.0] * 12, 2), (502, [-0.001] * 12, None)]
    bad = [None, [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [float("-inf")] + [1.0] * 11]
    return rows + [(-1 - i, v, 1) for i, v in enumerate(bad)]


@pytest.mark.parametrize("parts,entries,rounds", [(4, 64, 2), (3, 5, 3), (12, 1, 1)])
def test_codes_equal_a_full_search(spark, vectors, parts, entries, rounds):
    table = spark.createDataFrame([(*r, "x") for r in vectors], SCHEMA).repartition(5)
    books = vector_codes.fit_codebooks(table, parts, entries, rounds)
    found = vector_codes.with_label_errors(vector_codes.encode_vectors(table, books))
    want, digest = coded(vectors, parts, entries, rounds)
    rows = [(r.vec_id, bytes(r.code), r.error, r.label_error) for r in found.collect()]
    assert sorted(rows) == want
    assert books.sha256() == digest


def test_slices_find_far_and_equal_entries():
    book = vector_codes.SlicedCodebook(np.array([[5, 5], [0, 0], [0, 0], [1_000_000, 0]]))
    index, apart = book.nearest(np.array([[0, 1], [700_000, 0], [-(2**28), 2**28], [5, 5]]))
    assert index.tolist() == [1, 3, 1, 0]
    assert apart.tolist()[:2] == [1, 300_000**2]


def test_short_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0], None, "x"), (2, [1.0, 2.0, 3.0], 1, "x"), (3, [], 1, "x")], SCHEMA)
    books = vector_codes.fit_codebooks(few, parts=2)
    assert books.entries.shape == (2, 3, 2)
    assert [r.error for r in vector_codes.encode_vectors(few, books).collect()] == [0, 0, 0]
    none = few.limit(0)
    books = vector_codes.fit_codebooks(none, parts=2)
    assert vector_codes.with_label_errors(vector_codes.encode_vectors(none, books)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(few, entries=65)
