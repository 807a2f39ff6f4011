"""Toxicity by a learned lexicon, misspellings included, weighed by how a term is used.

1. On a bounded sample of labelled texts, words and word beginnings are picked that hardly
   occur in clean texts: those of many different toxic texts, and, greedily, those that
   explain toxic texts which no other picked term does.
2. The terms form a trie. It is intersected with a Levenshtein automaton, so that a word is
   held against all terms and their misspellings at once, letter by letter.
3. The words around a hit tell quotation from abuse. How much a quoted, misspelled or plain hit
   of a term weighs is learned from the sample.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashing import folded_words, shingles, word_hashes

SAMPLE_ROWS = 10_000
MAX_TRANSITIONS = 200_000  # that an automaton remembers; results do not depend on it
MIN_TEXTS = 7
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)
_SHORT = 6  # terms with fewer letters have many innocent neighbours
_CONTEXT = 60
_OPENING, _CLOSING = "\"“„«‘", "\"”“»’"
#: Chance that a hit is toxic before any was seen, by whether it is misspelled and whether it is quoted.
_PRIOR = {(False, False): 0.95, (True, False): 0.75, (False, True): 0.35, (True, True): 0.25}


def allowed_edits(term: str, shortest: int = _SHORT) -> int:
    """Misspellings accepted of a term; none if it has fewer than `shortest` letters."""
    return 0 if len(term) < shortest else 1 if len(term) < 11 else 2


class LexiconAutomaton:
    """All words within the allowed edits of a term; a final `*` makes a term stand for all words that begin so.

    Terms of four and five letters take an edit only if `clean_words` are given, the innocent words next to them,
    which then count as no misspelling of these terms.

    A state is the set of trie nodes that the letters so far can lead to, with the edits spent.
    States and their transitions are worked out when first needed and kept, until there are too many.
    """

    def __init__(self, terms: list[str], clean_words: frozenset[str] | None = None):
        self._clean_words = clean_words or frozenset()
        self._shortest = _SHORT if clean_words is None else 4
        self.stems = {term[:-1] for term in terms if term.endswith("*")}
        self._children: list[dict[str, int]] = [{}]
        self._term: list[str | None] = [None]
        self._edits = [0]
        for term in terms:
            if not term.endswith("*"):
                self._add(term)
        self._letters = {letter for node in self._children for letter in node}
        self._forget()

    def _forget(self) -> None:
        self._ids: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._next: dict[tuple[int, str], int] = {}
        self._start = self._state({0: 0})

    def _add(self, term: str) -> None:
        node, edits = 0, allowed_edits(term, self._shortest)
        self._edits[0] = max(self._edits[0], edits)
        for letter in term:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
                self._term.append(None)
                self._edits.append(0)
            node = self._children[node][letter]
            self._edits[node] = max(self._edits[node], edits)
        self._term[node] = term

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a state, after adding the nodes reached by leaving out letters of a term."""
        todo = list(reached.items())
        while todo:
            node, spent = todo.pop()
            for child in self._children[node].values():
                if spent < self._edits[child] and spent + 1 < reached.get(child, 99):
                    reached[child] = spent + 1
                    todo.append((child, spent + 1))
        key = frozenset(reached.items())
        if key not in self._ids:
            self._ids[key] = len(self._states) if key else -1
            if key:
                self._states.append(key)
        return self._ids[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, spent: int) -> None:
            if spent <= self._edits[node] and spent < reached.get(node, 99):
                reached[node] = spent

        for node, spent in self._states[state]:
            reach(node, spent + 1)
            for other, child in self._children[node].items():
                reach(child, spent + (other != letter))
        return self._state(reached)

    def find(self, word: str) -> tuple[str, bool] | None:
        """The term that a word stands for and whether it is misspelled; None if there is none."""
        for length in _STEMS:
            if len(word) > length and word[:length] in self.stems:
                return word[:length] + "*", False
        if len(self._next) > MAX_TRANSITIONS:
            self._forget()
        state = self._start
        for letter in word:
            step = (state, letter if letter in self._letters else "")
            if step not in self._next:
                self._next[step] = self._step(*step)
            state = self._next[step]
            if state < 0:
                return None
        found = [(spent, self._term[node]) for node, spent in self._states[state]
                 if self._term[node] and spent <= allowed_edits(self._term[node], self._shortest)
                 and not (spent and len(self._term[node]) < _SHORT and word in self._clean_words)]
        return (min(found)[1], min(found)[0] > 0) if found else None


def find_hits(text: str | None, lexicon: LexiconAutomaton) -> set[tuple[str, bool, bool]]:
    """(term, misspelled, quoted) of all hits; quoted if quotation marks stand on both sides nearby."""
    lowered = (text or "").lower()
    known = {word: hit for word in set(_WORD.findall(lowered)) if (hit := lexicon.find(word))}
    hits = set()
    for match in _WORD.finditer(lowered) if known else ():
        if hit := known.get(match.group()):
            before = lowered[max(0, match.start() - _CONTEXT):match.start()].rpartition("\n")[2]
            after = lowered[match.end():match.end() + _CONTEXT].partition("\n")[0]
            opened = sum(before.count(mark) for mark in _OPENING) % 2 == 1
            hits.add((*hit, opened and any(mark in after for mark in _CLOSING)))
    return hits


def _terms(text: str) -> set[str]:
    words = {word for word in _WORD.findall(text.lower()) if len(word) > 2}
    return words | {word[:n] + "*" for word in words for n in _STEMS if len(word) > n}


class ToxicityModel:
    """The lexicon, the weight of each kind of hit, and the innocent words next to short terms."""

    def __init__(self, terms: list[str], weights: dict[tuple[str, bool, bool], float], clean_words: frozenset[str] = frozenset()):
        self.terms, self.weights, self.clean_words = terms, weights, clean_words
        self._lexicon: LexiconAutomaton | None = None

    def __getstate__(self):
        return self.__dict__ | {"_lexicon": None}

    @property
    def lexicon(self) -> LexiconAutomaton:
        self._lexicon = self._lexicon or LexiconAutomaton(self.terms, self.clean_words)
        return self._lexicon

    def hits(self, text: str | None) -> set[tuple[str, bool, bool]]:
        return find_hits(text, self.lexicon)

    def score(self, text: str | None) -> float:
        """The chance that at least one hit is meant, taking hits as independent."""
        innocent = 1.0
        for hit in self.hits(text):
            innocent *= 1 - self.weights.get(hit, _PRIOR[hit[1:]])
        return 1 - innocent


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
                       text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from documents labelled 1 (toxic) or 0; rows without a label or text are left out.

    At most about `sample_rows` labelled documents are read, half of them toxic if there are as many, chosen by a
    hash of the id. Without toxic texts the lexicon is empty and every score is 0.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    limits = {label: int(min(1.0, sample_rows / 2 / max(1, sizes.get(label, 0))) * 2**62) for label in (0, 1)}
    chosen = labelled.where(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id"), 2)
                            <= F.when(F.col("toxic") == 1, limits[1]).otherwise(limits[0]))
    # The hint is safe: the sample has a bounded number of (id, label) rows.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
              .join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(_terms(text))
        terms = list(seen[0] | seen[1])
        for i in range(0, len(terms), 10_000):
            part = terms[i:i + 10_000]
            yield pa.RecordBatch.from_pydict({"term": pa.array(part, pa.string()), "toxic": pa.array([seen[1][t] for t in part], pa.int64()),
                                              "clean": pa.array([seen[0][t] for t in part], pa.int64())})

    counts = (sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic >= 2 AND 50 * clean <= toxic").select("term").collect())  # bounded by the sample
    candidates = {row["term"] for row in counts}

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "sketch": pa.array([_sketch(text) for text in texts], pa.int64()),
                "terms": pa.array([sorted(_terms(text) & candidates) for text in texts], pa.list_(pa.string()))})

    toxic = sample.where("toxic = 1").mapInArrow(keep, "sketch long, terms array<string>").collect()
    texts = [(row["sketch"], set(row["terms"])) for row in toxic]
    return _weigh(sample, sorted({*_frequent_terms(texts), *_pick_terms([terms for _, terms in texts])}), sizes)


def _sketch(text: str) -> int:
    """One MinHash value: near copies mostly share it."""
    hashes = shingles(word_hashes(folded_words(text)), 3)
    return int(hashes.min() >> np.uint64(1)) if len(hashes) else 0


def _frequent_terms(texts: list[tuple[int, set[str]]]) -> list[str]:
    """Terms of at least MIN_TEXTS different toxic texts, where copies count once.

    A beginning is left out if one whole word makes up most of its texts, and the other way round.
    """
    holders = defaultdict(set)
    for sketch, terms in texts:
        for term in terms:
            holders[term].add(sketch)
    frequent = [term for term in holders if len(holders[term]) >= MIN_TEXTS]
    picked: list[str] = []
    # Among terms with about as many texts, the more specific one comes first.
    for term in sorted(frequent, key=lambda term: (-round(10 * log(len(holders[term]))), term.endswith("*"), -len(term), term)):
        related = (other for other in picked if term.startswith(other.rstrip("*")) or other.startswith(term.rstrip("*")))
        if not any(len(holders[term] & holders[other]) >= 0.8 * len(holders[term]) for other in related):
            picked.append(term)
    return picked


def _pick_terms(texts: list[set[str]]) -> list[str]:
    """Terms in order of the toxic texts that only they explain, down to two texts each."""
    holders = defaultdict(set)
    for i, terms in enumerate(texts):
        for term in terms:
            holders[term].add(i)
    picked = []
    while holders:
        # Among equals, a whole word says more than a beginning, and a longer one more than a shorter one.
        best = max(holders, key=lambda term: (len(holders[term]), not term.endswith("*"), len(term), term))
        explained = holders.pop(best)
        if len(explained) < 2:
            break
        picked.append(best)
        for i in explained:
            for term in texts[i]:
                if term in holders:
                    holders[term].discard(i)
    return picked


def _clean_neighbours(sample: DataFrame, terms: list[str]) -> dict[str, int]:
    """The words of clean texts that are one edit from a short term, with the number of these texts."""
    model = ToxicityModel(terms, {})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word for text in batch.column(0).to_pylist() for word in set(_WORD.findall(text.lower()))
                     if (hit := model.lexicon.find(word)) and hit[1] and len(hit[0]) < _SHORT]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], ["word"])

    found = sample.where("toxic = 0").select("text").mapInArrow(find, "word string").groupBy("word").count()
    return {row["word"]: row["count"] for row in found.collect()}


def _weigh(sample: DataFrame, terms: list[str], sizes: dict[int, int]) -> ToxicityModel:
    neighbours = _clean_neighbours(sample, terms)
    # Words of a single clean text count against misspellings here: they tell how often an unknown innocent word turns up.
    model = ToxicityModel(terms, {}, frozenset(word for word, texts in neighbours.items() if texts > 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = ["\n".join(f"{term} {int(wrong)} {int(quoted)}" for term, wrong, quoted in sorted(model.hits(text)))
                    for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.string()), batch.column(1).cast(pa.int32())], ["hits", "toxic"])

    seen, drawn = {0: Counter(), 1: Counter()}, Counter()
    for row in sample.mapInArrow(find, "hits string, toxic int").groupBy("hits", "toxic").count().collect():
        drawn[row["toxic"]] += row["count"]
        hits = [(term, wrong == "1", quoted == "1") for term, wrong, quoted in map(str.split, row["hits"].splitlines())]
        plain = [hit for hit in hits if hit[1:] == (False, False)]
        for hit in plain or hits:  # a plain hit explains a text; others say nothing beside it
            seen[row["toxic"]][hit] += row["count"]
    # One clean text of the sample stands for so many, measured in toxic ones.
    scale = (sizes.get(0, 0) / max(1, drawn[0])) / max(1e-9, sizes.get(1, 0) / max(1, drawn[1]))
    return ToxicityModel(terms, {
        hit: (seen[1][hit] + 2 * _PRIOR[hit[1:]]) / (seen[1][hit] + scale * seen[0][hit] + 2) for hit in seen[0] | seen[1]},
        frozenset(neighbours))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents with `score` added, from 0 (no term found, empty and null texts too) to 1; a column of that name is replaced.

    Every row is judged on its own, so repeated rows and ids get the same score for the same text. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c != "score"]

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return docs.select(*kept, score(F.col(text_col)).alias("score"))
