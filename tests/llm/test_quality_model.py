"""The quality classifier: its learning rule by hand, and labels it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from drivestat.llm import quality_model

SCHEMA = "doc_id long, text string, score int"


def test_one_step_by_hand():
    weights = quality_model.follow_the_leader([(np.array([0, 2]), np.array([1.0, 0.5]), 1)], 3, alpha=1, beta=1, l1=0, l2=0)
    # The gradients are -0.5 and -0.25; each weight is -z / (1 + |gradient|).
    assert weights.tolist() == pytest.approx([0.5 / 1.5, 0, 0.25 / 1.25])


def test_places_follow_the_text_alone():
    hasher = quality_model.NgramHasher(10)
    at, values = hasher.places("Some words, some WORDS")
    again, same = quality_model.NgramHasher(10).places("Some words, some WORDS")
    assert at.tolist() == again.tolist() and values.tolist() == same.tolist()
    assert len(set(at.tolist())) == len(at) and at.max() == 1024
    assert np.linalg.norm(values[:-1]) == pytest.approx(1)
    assert hasher.places("")[0].tolist() == [1024]
    assert quality_model.outline("WORD") != quality_model.outline("Word") != quality_model.outline("word")


def test_held_out_documents_are_told_apart(spark):
    draw = random.Random(1)

    def text(good: bool) -> str:  # made up for the test: junk repeats words or ends them in marks
        words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(40)]
        return " ".join(words) if good else " ".join(w + "!!" for w in words) if draw.random() < 0.5 else " ".join([words[0]] * 40)

    rows = [(i, text(i % 4 > 0), 7) for i in range(600)]
    rows += [(1000, None, 7), (1001, "", 7), (1002, "x " * 50_000, 7), (None, rows[1][1], 7), rows[1]]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [(1, None), (2, 5), (None, 1), (9999, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality_model.fit_quality(documents, labels, group_size=150)
    scores = quality_model.score_quality(documents, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    held_out = {r.doc_id: r.score for r in scores if r.doc_id is not None and 400 <= r.doc_id < 600}
    assert sum((score >= 0.3) == (i % 4 > 0) for i, score in held_out.items()) >= 195
    of = {r.doc_id: r.score for r in scores}
    assert of[1000] == of[1001]
    assert of[None] == of[1]


def test_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "a b", 1)], SCHEMA)
    model = quality_model.fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality_model.score_quality(documents, model).collect()] == [0.5]
    assert quality_model.score_quality(documents.limit(0), model).count() == 0
