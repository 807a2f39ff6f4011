"""Quality of documents from their lines, by a linear-chain conditional random field.

Every line that is not blank is good or bad. Its own form and that of the lines next to it speak for one or the other: how
much of it is upper case, digits, punctuation or other symbols, how long it and its words are, how often it
repeats a word, and how it ends. A good line is likelier beside good ones. The forward-backward algorithm gives the
chance that each line is good; their mean, weighted by length, is turned into the chance that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
_LEVELS = 8
_FEATURES = 8 * _LEVELS
_NOTHING = 3 * _FEATURES  # stands for the features of a line before the first and after the last
_SHARES = np.array([0.002, 0.01, 0.03, 0.08, 0.15, 0.3, 0.6])
_LENGTHS = np.array([8, 20, 50, 120, 300, 800, 3000])
_WORD_LENGTHS = np.array([2, 3, 4, 5, 6.5, 8, 12])
_LETTER, _UPPER, _DIGIT, _SPACE, _POINT, _SYMBOL = range(6)
_CHARACTERS_AT_ONCE = 1_000_000
_STEPS = 32  # lines of a chain when learning; longer texts make several chains
_ROUNDS = 150


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    def kind(character: str) -> int:
        if character.isalpha():
            return _UPPER if character.isupper() else _LETTER
        return _DIGIT if character.isdigit() else _SPACE if character.isspace() else _POINT if character in ".,;:!?'\"()-¿¡«»" else _SYMBOL

    return np.fromiter((kind(chr(c)) for c in range(0x110000)), dtype=np.int8, count=0x110000)


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each line that is not blank: its features, one level for each of eight, and its characters without spaces."""
    lines = [line for line in (text or "").split("\n") if not line.isspace() and line]
    counts = np.zeros((len(lines), 6), dtype=np.int64)
    for number, line in enumerate(lines):
        for start in range(0, len(line), _CHARACTERS_AT_ONCE):
            codes = np.frombuffer(line[start:start + _CHARACTERS_AT_ONCE].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            counts[number] += np.bincount(_kinds()[codes], minlength=6)
    words = [line.split() for line in lines]
    total, distinct = (np.array(values, dtype=np.int64) for values in ([len(w) for w in words], [len(set(w)) for w in words]))
    visible = counts.sum(axis=1) - counts[:, _SPACE]
    letters = counts[:, _LETTER] + counts[:, _UPPER]
    shares = [counts[:, _UPPER] / np.maximum(letters, 1), counts[:, _DIGIT] / np.maximum(visible, 1), counts[:, _POINT] / np.maximum(visible, 1),
              counts[:, _SYMBOL] / np.maximum(visible, 1), 1 - distinct / np.maximum(total, 1)]
    ends = [_kinds()[ord(line.rstrip()[-1])] if line.strip() else 0 for line in lines]
    levels = [*(np.searchsorted(_SHARES, share) for share in shares), np.searchsorted(_LENGTHS, visible),
              np.searchsorted(_WORD_LENGTHS, visible / np.maximum(total, 1)), np.array(ends, dtype=np.int64)]
    return np.stack(levels, axis=1).astype(np.uint8).reshape(-1, 8), visible


def _with_neighbours(levels: np.ndarray) -> np.ndarray:
    """Which weights count for each line: those of its features, of the line before and of the one after."""
    own = levels.astype(np.int64) + np.arange(8) * _LEVELS
    around = np.full((len(own) + 2, 8), -1)
    around[1:-1] = own
    return np.concatenate([own, *(np.where(side < 0, _NOTHING, side + shift * _FEATURES)
                                  for shift, side in ((1, around[:-2]), (2, around[2:])))], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features for a good line, of the steps from line to line, and of the mean for the document.

    `steps` has the odds factors of (bad, bad), (bad, good), (good, bad) and (good, good).
    """

    weights: np.ndarray
    steps: np.ndarray
    slope: float
    offset: float
    blank: float

    def good_lines(self, levels: np.ndarray) -> np.ndarray:
        """The chance that each line is good, given all lines of the document."""
        if not len(levels):
            return np.empty(0)
        seen = np.exp(np.clip(self.weights[_with_neighbours(levels)].sum(axis=1), -30, 30)).tolist()
        bad_bad, bad_good, good_bad, good_good = self.steps.tolist()
        ahead = [seen[0]]
        for odds in seen[1:]:
            ahead.append(odds * (bad_good + ahead[-1] * good_good) / (bad_bad + ahead[-1] * good_bad))
        behind = [1.0]
        for odds in seen[:0:-1]:
            odds *= behind[-1]
            behind.append((good_bad + odds * good_good) / (bad_bad + odds * bad_good))
        odds = np.array(ahead) * np.array(behind[::-1])
        return odds / (1 + odds)

    def score(self, text: str | None) -> float:
        """The chance that a document is good."""
        levels, sizes = line_features(text)
        if not len(levels):
            return self.blank
        return float(_sigmoid(self.slope * _logit(self.good_lines(levels) @ sizes / sizes.sum()) + self.offset))


def _sigmoid(value):
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def _logit(share):
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _climb(gradient, start: np.ndarray, rounds: int = _ROUNDS, rate: float = 0.1) -> np.ndarray:
    """Follow a gradient upwards, with a step size for each value from its own history."""
    values, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, rounds + 1):
        slope = gradient(values)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return values


def _chances(odds: np.ndarray, inside: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of good for every line of many chains, one to a column, and the expected number of each step."""
    bad_bad, bad_good, good_bad, good_good = steps
    ahead, behind = odds.copy(), np.ones_like(odds)
    for t in range(1, len(odds)):
        before = ahead[t - 1]
        ahead[t] *= (bad_good + before * good_good) / (bad_bad + before * good_bad)
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1] * behind[t + 1]
        behind[t] = np.where(inside[t + 1], (good_bad + after * good_good) / (bad_bad + after * bad_good), 1)
    after, before = (odds * behind)[1:], ahead[:-1]
    parts = [np.full_like(after, bad_bad), bad_good * after, good_bad * before, good_good * before * after]
    share = inside[1:] / sum(parts)
    both = ahead * behind
    return both / (1 + both), np.array([(part * share).sum() for part in parts])


def _learn(features: np.ndarray, good: np.ndarray, place: np.ndarray, inside: np.ndarray, with_steps: bool) -> tuple[np.ndarray, np.ndarray]:
    """Weights and step factors that make the given line labels likeliest; `place` has the line number of each cell."""
    labels = good[place]
    observed = np.bincount((2 * labels[:-1] + labels[1:])[inside[1:]], minlength=4)

    def gradient(values: np.ndarray) -> np.ndarray:
        weights, steps = values[:-4], values[-4:]
        odds = np.exp(np.clip(weights[features].sum(axis=1), -30, 30))
        chances, pull = odds / (1 + odds), np.zeros(4)
        if with_steps:
            in_chains, expected = _chances(np.where(inside, odds[place], 1.0), inside, np.exp(steps))
            chances[place[inside]] = in_chains[inside]
            pull = observed - expected - 0.3 * steps
        own = np.bincount(features.ravel(), np.repeat(good - chances, features.shape[1]), minlength=len(weights))
        return np.concatenate((own - 0.3 * weights, pull)) / len(good)

    found = _climb(gradient, np.zeros(_NOTHING + 1 + 4))
    return found[:-4], np.exp(found[-4:])


def _fit(documents: list[tuple[np.ndarray, np.ndarray, int]]) -> QualityModel:
    """Learn from (features, sizes, label) of documents.

    Only the documents have labels. Lines take over that of their document first. Lines of bad documents that look good
    by themselves then count as good, but for the worst one, and the steps are learned with these labels.
    """
    blank = [label for levels, _, label in documents if not len(levels)]
    documents = [document for document in documents if len(document[0])]
    labels = np.array([label for *_, label in documents])
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return QualityModel(np.zeros(_NOTHING + 1), np.ones(4), 0.0, float(_logit(share)), float(share))
    lengths = np.array([len(levels) for levels, *_ in documents])
    features = np.concatenate([_with_neighbours(levels) for levels, *_ in documents])
    good = np.repeat(labels, lengths)
    first = np.cumsum(lengths) - lengths
    starts = np.concatenate([np.arange(start, start + length, _STEPS) for start, length in zip(first, lengths)])
    stops = np.minimum(starts + _STEPS, np.repeat(first + lengths, -(-lengths // _STEPS)))
    place = starts + np.arange(min(_STEPS, int(lengths.max())))[:, None]
    inside = place < stops
    place = np.where(inside, place, 0)

    weights, _ = _learn(features, good, place, inside, with_steps=False)
    alone = weights[features].sum(axis=1)
    worst = np.minimum.reduceat(alone, first)
    good = np.where((alone > 0) & (alone > np.repeat(worst, lengths)), 1, good)
    weights, steps = _learn(features, good, place, inside, with_steps=True)
    model = QualityModel(weights, steps, 1.0, 0.0, 0.0)
    means = _logit(np.array([model.good_lines(levels) @ sizes / sizes.sum() for levels, sizes, _ in documents]))

    def gradient(values: np.ndarray) -> np.ndarray:
        miss = labels - _sigmoid(values[0] * means + values[1])
        return np.array([(miss * means).sum() - 0.1 * values[0], miss.sum()]) / len(labels)

    slope, offset = _climb(gradient, np.array([1.0, 0.0]))
    return QualityModel(weights, steps, float(slope), float(offset), float((sum(blank) + share) / (len(blank) + 1)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from documents labelled 1 (good) or 0 (bad); rows without a label are left out.

    About `sample_rows` labelled documents at most are read, chosen by a hash of the id. One task learns from the features of
    their lines. Without labels every document scores 0.5.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    limit = int(min(1.0, sample_rows / max(1, labelled.count())) * 2**62)
    chosen = labelled.where(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id"), 2) <= limit)
    # The hint is safe: the sample has a bounded number of (id, label) rows.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([levels.tobytes() for levels, _ in found], pa.binary()),
                 pa.array([sizes.tobytes() for _, sizes in found], pa.binary()), batch.column(2)], ["id", "levels", "sizes", "label"])

    def learn(group: pa.Table) -> pa.Table:
        rows = sorted(zip(*(group[name].to_pylist() for name in ("id", "levels", "sizes", "label"))))
        model = _fit([(np.frombuffer(levels, dtype=np.uint8).reshape(-1, 8), np.frombuffer(sizes, dtype=np.int64), label)
                      for _, levels, sizes, label in rows])
        return pa.table({"weights": [model.weights.tolist()], "steps": [model.steps.tolist()],
                         "slope": [model.slope], "offset": [model.offset], "blank": [model.blank]})

    described = sample.mapInArrow(describe, f"id {sample.schema['id'].dataType.simpleString()}, levels binary, sizes binary, label int")
    found = described.groupBy(F.lit(0).alias("all")).applyInArrow(
        learn, "weights array<double>, steps array<double>, slope double, offset double, blank double").first()
    if found is None:
        return QualityModel(np.zeros(_NOTHING + 1), np.ones(4), 0.0, 0.0, 0.5)
    return QualityModel(np.array(found["weights"]), np.array(found["steps"]), found["slope"], found["offset"], found["blank"])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents with `score` added, the chance from 0 to 1 that they are good; a column of that name is replaced.

    Null, empty and blank texts all get the score learned for texts without lines. An empty table gives an empty result.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return docs.select(*[c for c in docs.columns if c != "score"], score(F.col(text_col)).alias("score"))
