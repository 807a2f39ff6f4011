"""Cutting texts for fill-in-the-middle training, and restoring them. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from loglens.llm.fill_in_middle import arrange, contents, cut, digest, fill_in_middle, restore, restore_documents

TEXTS = ["", None, "a", "word", "two words", "<P> is taken", "a<S", "P>x", "ñandú 🎈 über\n\nalles", "x" * 5000, "é" * 3000,
         *(" ".join(random.Random(i).choices(["ab", "ñ", "1", "<", "P>", "\n", "🎈"], k=i)) for i in range(60))]


def test_outputs_restore_to_the_same_text(spark):
    rows = [(i, text, f"old {i}") for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = restore_documents(fill_in_middle(docs, plain_percent=5, spm_percent=50)).collect()
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}
    for row in found:
        text = row["text"] or ""
        assert row["restored"] == text
        assert row["n_units"] == len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text))
        if row["form"] == "plain":
            assert row["output"] == text and row["prefix_chars"] is None and row["middle_chars"] is None
            continue
        prefix, middle = text[:row["prefix_chars"]], text[row["prefix_chars"]:][:row["middle_chars"]]
        suffix = text[len(prefix) + len(middle):]
        assert row["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert not any(re.search("[A-Za-z]$", a) and re.match("[A-Za-z]", b) for a, b in ((prefix, middle + suffix), (middle, suffix)))


def test_texts_with_a_sentinel_stay_plain(spark):
    docs = spark.createDataFrame([(i, f"{i} <M> here") for i in range(40)], "doc_id long, text string")
    assert {row["form"] for row in fill_in_middle(docs).collect()} == {"plain"}


def test_digests_equal_those_of_whole_texts_and_reruns_agree(spark):
    docs = spark.createDataFrame([(i % 7 or None, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    found = restore_documents(fill_in_middle(docs)).withColumn("same", F.expr(
        "output_sha256 = sha2(output, 256) AND restored_sha256 = sha2(coalesce(text, ''), 256)"))
    first, second = ({(row["doc_id"], row["text"], row["output"]) for row in found.collect()} for _ in range(2))
    assert first == second and found.where("NOT same").count() == 0
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_cutting_pieces_copies_nothing_and_keeps_every_byte():
    text = b"0123456789"
    before, after = cut([(0, 0, 4), (0, 4, 10)], 6)
    assert before == [(0, 0, 4), (0, 4, 6)] and after == [(0, 6, 10)]
    parts = {"prefix": before[:1], "middle": before[1:], "suffix": after}
    output = b"".join(contents(arrange(parts, "spm"), text))
    assert output == b"<S>6789<P>0123<M>45"
    assert digest(restore(output, "spm"), output) == digest([(0, 0, 10)], text)
