"""The stages of the corpus pipeline on odd rows and on planted copies. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size string, taken string, kept string, score string, component_id string")
EXTRA = ("a", "b", "c", "d", "e")  # columns named like those that the operators add


def _words(rng, count):
    return [f"{rng.choice('bdfglm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.randrange(1000):03d}x" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    texts = {i: "\n".join(" ".join(_words(rng, 12)) for _ in range(6)) for i in range(40)}
    passage = " ".join(_words(rng, 15))
    texts[40] = f"{' '.join(_words(rng, 20))} {passage} {' '.join(_words(rng, 20))}"
    words = " ".join(_words(rng, 90)).split(" ")
    texts[41], texts[42] = " ".join(words), " ".join(["changed", *words[1:-1], "too"])
    texts[43] = texts[0]
    return texts, passage


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "en", "s" if i % 2 else None, len(text or ""), *EXTRA) for i, text in texts.items()], SCHEMA)


def _write_benchmark(spark, folder, items):
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_odd_rows_and_empty_tables(spark, tmp_path):
    folder = _write_benchmark(spark, tmp_path, [None, "", "one"])
    odd = _docs(spark, dict(enumerate([None, "", " \n\t", "...", "one", "same text here", "same text here", "long " * 30_000, "\n" * 500])))
    missing = spark.createDataFrame([(None,) * 10] * 2, SCHEMA)
    for docs in (odd, missing, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, folder)
            assert kept.count() <= docs.count(), name
            if name != corpus_pipeline.STAGES[-1][0]:
                assert kept.schema.names == docs.schema.names, name


def test_the_pipeline_drops_what_was_planted_and_keeps_the_rest(spark, tmp_path, texts):
    texts, passage = texts
    folder = _write_benchmark(spark, tmp_path, [passage])
    _docs(spark, texts | {44: None, 45: "12 34"}).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert {row["doc_id"] for row in docs.select("doc_id").collect()} == set(texts) - {40, 42, 43}
    mixed = corpus_pipeline.run(spark, folder)
    assert 0 < mixed.count() <= len(texts) - 3 and mixed.where("taken <= 0").isEmpty()
