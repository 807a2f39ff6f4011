"""The conditional random field over lines against all labellings, and its accuracy. All texts are made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np

from loglens.llm import line_quality
from loglens.llm.line_quality import QualityModel, fit_quality_model, line_features, score_quality


def test_chances_of_lines_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(3)
    model = QualityModel(draw.normal(0, 0.3, line_quality._NOTHING + 1), np.array([1.5, 0.4, 0.7, 2.0]), 1.0, 0.0, 0.5)
    levels, _ = line_features("One line.\nTWO!! LINES\n\n3 | 4 | 5\n$$$ ###\nthe end")
    seen = np.exp(model.weights[line_quality._with_neighbours(levels)].sum(axis=1))
    total, good = 0.0, np.zeros(len(levels))
    for labels in itertools.product((0, 1), repeat=len(levels)):
        chance = np.prod([odds for odds, label in zip(seen, labels) if label])
        chance *= np.prod([model.steps[2 * a + b] for a, b in zip(labels, labels[1:])])
        total += chance
        good += chance * np.array(labels)
    assert np.allclose(model.good_lines(levels), good / total)


def test_chains_side_by_side_agree_with_single_ones():
    draw = np.random.default_rng(4)
    steps = np.array([1.5, 0.4, 0.7, 2.0])
    odds = np.exp(draw.normal(0, 1, (6, 5)))
    inside = np.arange(6)[:, None] < np.array([6, 1, 3, 6, 2])
    chances, expected = line_quality._chances(np.where(inside, odds, 1.0), inside, steps)
    pairs = np.zeros(4)
    for chain, length in enumerate([6, 1, 3, 6, 2]):
        total, good, counts = 0.0, np.zeros(length), np.zeros(4)
        for labels in itertools.product((0, 1), repeat=length):
            kinds = [2 * a + b for a, b in zip(labels, labels[1:])]
            chance = np.prod(odds[:length, chain] ** np.array(labels)) * np.prod(steps[kinds])
            total += chance
            good += chance * np.array(labels)
            counts += chance * np.bincount(kinds, minlength=4)
        assert np.allclose(chances[:length, chain], good / total)
        pairs += counts / total
    assert np.allclose(expected, pairs)


def _text(draw: random.Random, good: bool) -> str:
    lines = []
    for _ in range(draw.randrange(1, 12)):
        words = [draw.choice(["river", "stone", "walks", "over", "the", "a"]) for _ in range(draw.randrange(4, 20))]
        lines.append(" ".join(words).capitalize() + "." if good or draw.random() < 0.2 else " ".join(w + "%%" for w in words).upper())
    return "\n".join(lines)


def test_held_out_documents_are_told_apart(spark):
    draw = random.Random(1)
    rows = [(i, _text(draw, i % 4 > 0), "old") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    scores = {row["doc_id"]: row["score"] for row in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    right = [(scores[i] >= 0.7) == (i % 4 > 0) for i in range(200, 400)]
    assert sum(right) >= 190


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "x" * 100_000), (4, "x\n" * 5000), (None, "word\x00\n\r\n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for labels in ([], [(4, 1)], [(4, 1), (2, 0), (None, 1), (1, None), (4, 1)]):
        model = fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [row["score"] for row in score_quality(docs, model).collect()]
        assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
        assert scores[0] == scores[1] == scores[2]
    assert score_quality(docs.limit(0), model).count() == 0
