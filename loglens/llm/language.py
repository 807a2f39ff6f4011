"""Language identification by the nearest of several centroids per language.

A text becomes the TF-IDF vector of its letter n-grams (one to three characters, hashed
to a fixed number of features), scaled to length one. Each language has a few
centroids, found by spherical k-means on a sample of labelled texts, so that a
language with several styles is not averaged into one. A text gets the language
of the centroid with the largest cosine. It is rejected if even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stored

FEATURES = 4096
SAMPLE_ROWS = 4000
CENTROIDS = 4
UNKNOWN = "und"
_SPACE = 32
_CHARACTERS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights, one unit centroid per row with its language, and the lowest accepted cosine by text length."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


_NOTHING_LEARNED = LanguageModel(np.ones(FEATURES), np.empty((0, FEATURES), dtype=np.float32), [], np.zeros(32))


@cache
def _letters() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a combining mark, which belongs to the letter before it, 0 for others."""
    return np.fromiter((2 if chr(c).isalpha() else category(chr(c))[0] == "M" for c in range(0x110000)), dtype=np.int8, count=0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed 1- to 3-character runs; None for a text without letters.

    All that is not a letter counts as one space between words. Long texts are read in slices, each after the last
    two characters of the one before, so that no run is lost.
    """
    total, has_letters, after_space = np.zeros(FEATURES, dtype=np.int64), False, False
    before = np.empty(0, dtype=np.uint32)
    for start in range(0, len(text or ""), _CHARACTERS_AT_ONCE):
        part = text[start:start + _CHARACTERS_AT_ONCE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, dtype=np.uint32)
        kinds = _letters()[codes]
        has_letters = has_letters or bool((kinds == 2).any())
        is_space = kinds == 0
        repeated_space = is_space & np.concatenate(([after_space], is_space[:-1]))
        after_space = bool(is_space[-1])
        codes = np.where(is_space, _SPACE, codes)[~repeated_space]
        ends = [[_SPACE] if start == 0 else [], [_SPACE] if start + _CHARACTERS_AT_ONCE >= len(text) else []]
        codes = np.concatenate((before, ends[0], codes, ends[1])).astype(np.uint32)
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35)
        known = len(before)
        hashed = np.concatenate((one[known:], two[max(known - 1, 0):], three[max(known - 2, 0):])) >> np.uint32(20)
        total += np.bincount(hashed, minlength=FEATURES)
        before = codes[-2:]
    return total if has_letters else None


def _vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * weights
    return values / max(np.linalg.norm(values), 1e-12)


def _length_band(counts: np.ndarray) -> int:
    return min(int(counts.sum()).bit_length(), 31)


def fit_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS,
) -> LanguageModel:
    """Learn from all rows with a language and a text that has letters.

    Document frequencies count every row. The centroids are fitted on a
    sample of about `sample_rows` rows, shared evenly by the languages and
    chosen by a hash of the id, so that reruns agree. Without any usable row the model knows no
    language and takes every text for `und`.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(id_col)), 2).alias("draw")
                           ).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return _NOTHING_LEARNED
    share = sample_rows / len(sizes)
    limits = F.create_map(*[F.lit(v) for lang, n in sorted(sizes.items())
                            for v in (lang, int(min(1.0, share / n) * 2**62))])
    learned = rows.select("text", "lang", (F.col("draw") <= limits[F.col("lang")]).alias("sampled"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, n = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            langs, vectors = [], []
            for row in range(batch.num_rows):
                counts = ngram_counts(batch.column(0)[row].as_py())
                if counts is None:
                    continue
                frequency += counts > 0
                n += 1
                if batch.column(2)[row].as_py():
                    langs.append(batch.column(1)[row].as_py())
                    vectors.append(counts.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "n": pa.array([0] * len(langs), pa.int64()),
                                              "data": pa.array(vectors, pa.binary())})
        yield pa.RecordBatch.from_pydict({"lang": pa.array([None], pa.string()), "n": pa.array([n], pa.int64()),
                                          "data": pa.array([frequency.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, n = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            samples = batch.filter(pc.is_valid(batch.column(0)))
            yield samples
            for row in batch.filter(pc.is_null(batch.column(0))).to_pylist():
                frequency += np.frombuffer(row["data"], dtype=np.int64)
                n += row["n"]
        yield pa.RecordBatch.from_pydict({"lang": pa.array([None], pa.string()), "n": pa.array([n], pa.int64()),
                                          "data": pa.array([frequency.tobytes()], pa.binary())})

    schema = "lang string, n long, data binary"
    # Task totals are added up in a few tasks first, so that the driver gets a bounded number of them.
    counted = stored(learned.mapInArrow(count, schema).repartition(8).mapInArrow(add, schema), "language-sample")
    frequency, n = np.zeros(FEATURES), 0
    for row in counted.where("lang IS NULL").toLocalIterator():
        frequency += np.frombuffer(row["data"], dtype=np.int64)
        n += row["n"]
    return _fit(counted.where("lang IS NOT NULL"), np.log((1 + n) / (1 + frequency)) + 0.1, centroids)


def _fit(samples: DataFrame, weights: np.ndarray, centroids: int) -> LanguageModel:
    """Find the centroids of each language in a task of its own; only they and the cosines reach the driver."""
    positions = np.arange(1, FEATURES + 1)

    def cluster(group: pa.Table) -> pa.Table:
        counts = [np.frombuffer(data.as_py(), dtype=np.int32) for data in group["data"]]
        counts.sort(key=lambda row: int(row @ positions))  # the rows arrive in any order
        vectors = np.stack([_vector(row, weights).astype(np.float32) for row in counts])
        centres = _spherical_k_means(vectors, centroids).astype(np.float32)
        return pa.table({
            "lang": group["lang"][:1], "centres": pa.array([centres.tobytes()], pa.binary()),
            "nearest": pa.array([(vectors @ centres.T).max(axis=1).tolist()], pa.list_(pa.float64())),
            "bands": pa.array([[_length_band(row) for row in counts]], pa.list_(pa.int32()))})

    found = (samples.groupBy("lang")
             .applyInArrow(cluster, "lang string, centres binary, nearest array<double>, bands array<int>").collect())
    if not found:
        return _NOTHING_LEARNED
    found.sort(key=lambda row: row["lang"])
    centres = [np.frombuffer(row["centres"], dtype=np.float32).reshape(-1, FEATURES) for row in found]
    names = [row["lang"] for row, own in zip(found, centres) for _ in own]
    nearest, bands = (np.concatenate([row[name] for row in found]) for name in ("nearest", "bands"))
    lowest = float(np.quantile(nearest, 0.001))
    floors = np.array([0.5 * min([lowest, *nearest[bands == band]]) if band >= bands.min() else 0.0 for band in range(32)])
    return LanguageModel(weights, np.concatenate(centres), names, floors)


def _spherical_k_means(vectors: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    centres = vectors[[0]]
    while len(centres) < min(count, len(vectors)):  # start from texts far from all chosen ones
        centres = np.concatenate((centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents with lang_pred, score and rejected added.

    `score` is the cosine to the nearest centroid, from 0 to 1. `rejected` marks texts that
    are farther from it than half the closeness seen for any text of that length in
    training. A null text, or one without letters, has the language `und`, the score 0 and is
    rejected. Columns of these three names are replaced. Every row is judged on its own, repeated ones alike; an empty
    table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    languages = model.languages

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts):
        import pandas as pd

        rows = []
        for text in texts:
            counts = ngram_counts(text)
            if counts is None or not languages:
                rows.append((UNKNOWN, 0.0, True))
                continue
            cosines = model.centroids @ _vector(counts, model.weights).astype(np.float32)
            best = int(cosines.argmax())
            score = float(min(max(cosines[best], 0.0), 1.0))
            rows.append((languages[best], score, score < model.floors[_length_band(counts)]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return docs.select(*kept, nearest(F.col(text_col)).alias("__found")).select(*kept, "__found.*")
