"""Recover who speaks in plain-text transcripts and render them in one chat format.

A hidden Markov model reads a transcript line by line. Its states are the speaker's role and
whether the line opens a turn. A line is described by its speaker marker ("User:", "### Assistant",
"[system]"), an empty line before it, its length and a final question mark. Viterbi finds the
most likely sequence, so that a turn without a marker is recognised by its neighbours and form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
_NAMES = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|question|prompt|you|me|q",
    "assistant": "assistant|ai|bot|agent|answer|model|a",
}
_MARKER = re.compile(
    r"\s*[#*<>|\[(]{0,4}\s*(?:im_start\|>\s*)?(?:" + "|".join(f"(?P<{role}>{names})" for role, names in _NAMES.items())
    + r")\s*(?:[*|\])>]{0,3}\s*[:>]\s*[*]{0,2}|[*|\])>]{1,3}|$)\s*", re.IGNORECASE)
_SIZES = (4, 2, 8, 2)  # values of each feature: marker, empty line before, length, question
_STATES = 2 * len(ROLES)  # 2 * role + (0: opens a turn, 1: goes on)
#: Shares left for what the counted transcripts may not show: a line within a turn that looks like a marker,
#: empty lines within turns or none between them, and lines of any length.
_UNSEEN = ((0, slice(1, None, 2), 0.02), (1, slice(0, None, 2), 0.1), (1, slice(1, None, 2), 0.01), (2, slice(None), 0.1))


def _markers(lines: list[str]) -> list[tuple[int, int]]:
    """For every line: 1 + the role of its speaker marker and where its text begins, or (0, 0).

    A transcript names a role in one form. Of several forms, such as "User:" and "Question:", the one that stands most often
    at the start of a paragraph counts, the earliest of equals; the others are text.
    """
    found = [_MARKER.match(line) for line in lines]
    forms: dict[str, dict[str, int]] = {role: {} for role in ROLES}
    for number, marker in enumerate(found):
        if marker:
            seen = forms[marker.lastgroup]
            form = marker.group().strip().lower()
            seen[form] = seen.get(form, 0) + (1 if number and lines[number - 1].strip() else 1000)
    own = {role: max(seen, key=seen.get) for role, seen in forms.items() if seen}
    return [(1 + ROLES.index(marker.lastgroup), marker.end()) if marker and marker.group().strip().lower() == own[marker.lastgroup] else (0, 0)
            for marker in found]


def _features(lines: list[str], markers: list[tuple[int, int]]) -> tuple[np.ndarray, list[int]]:
    """The features of the lines that are not blank, and their numbers."""
    rows, numbers, empty = [], [], 0
    for number, (line, (kind, start)) in enumerate(zip(lines, markers)):
        if not line.strip():
            empty = 1
            continue
        size = len(line) - start
        rows.append((kind, empty, min(size.bit_length(), 10) // 2 if size < 256 else min(size.bit_length() - 4, 7),
                     int(line[start:].rstrip().endswith("?"))))
        numbers.append(number)
        empty = 0
    return np.array(rows, dtype=np.int64).reshape(-1, len(_SIZES)), numbers


class RoleModel:
    """Logarithmic chances of the first state, of the next one, and of each feature value in a state."""

    def __init__(self, first: np.ndarray, following: np.ndarray, features: list[np.ndarray]):
        self.first, self.following, self.features = (
            np.log(first / first.sum()), np.log(following / following.sum(axis=1, keepdims=True)),
            [np.log(table / table.sum(axis=1, keepdims=True)) for table in features])
        for table, states, share in _UNSEEN:
            chances = np.exp(self.features[table][states])
            self.features[table][states] = np.log((1 - share) * chances + share / chances.shape[1])

    def states(self, rows: np.ndarray) -> np.ndarray:
        """The most likely state of every line."""
        seen = sum(table[:, rows[:, i]] for i, table in enumerate(self.features)).T
        back = np.zeros((len(rows), _STATES), dtype=np.int8)
        score = self.first + seen[0]
        for i in range(1, len(rows)):
            options = score[:, None] + self.following
            back[i] = options.argmax(axis=0)
            score = options.max(axis=0) + seen[i]
        path = np.empty(len(rows), dtype=np.int64)
        path[-1] = score.argmax()
        for i in range(len(rows) - 1, 0, -1):
            path[i - 1] = back[i, path[i]]
        return path


def fit_role_model(transcripts: DataFrame, text_col: str = "text", turns_col: str = "line_turns") -> RoleModel:
    """Count states and features over transcripts with known turns.

    `line_turns` has a (role, opens) struct for every line of the text, blank ones included. Rows without it, and lines
    with another role than system, user or assistant, are left out. Only the sums leave the tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int, int], int] = {}
        for batch in batches:
            for text, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = text.split("\n")
                rows, numbers = _features(lines, _markers(lines))
                before = None
                for features, number in zip(rows.tolist(), numbers):
                    turn = turns[number] if number < len(turns) else None
                    if not turn or turn["role"] not in ROLES:
                        before = None
                        continue
                    state = 2 * ROLES.index(turn["role"]) + (not turn["opens"])
                    for key in [("first", 0, state) if before is None else ("next", before, state),
                                *((f"feature{i}", state, value) for i, value in enumerate(features))]:
                        totals[key] = totals.get(key, 0) + 1
                    before = state
        kinds, left, right = zip(*totals) if totals else ((), (), ())
        yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.string()), "a": pa.array(left, pa.int64()),
                                          "b": pa.array(right, pa.int64()), "n": pa.array(list(totals.values()), pa.int64())})

    first, following = np.full(_STATES, 0.1), np.full((_STATES, _STATES), 0.1)
    # Before any count, a marker speaks for its role, and the form of a line for none.
    features = [np.full((_STATES, _SIZES[0]), 0.1), *(np.ones((_STATES, size)) for size in _SIZES[1:])]
    for role in range(len(ROLES)):
        features[0][2 * role, 1 + role] += 5
    rows = transcripts.select(F.col(text_col).alias("text"), F.col(turns_col).alias("turns")).where(
        "text IS NOT NULL AND turns IS NOT NULL")
    for row in rows.mapInArrow(count, "kind string, a long, b long, n long").groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect():
        if row["kind"] == "first":
            first[row["b"]] += row["n"]
        elif row["kind"] == "next":
            following[row["a"], row["b"]] += row["n"]
        else:
            features[int(row["kind"][-1])][row["a"], row["b"]] += row["n"]
    return RoleModel(first, following, features)


def parse_turns(text: str | None, model: RoleModel) -> list[dict[str, str]]:
    """The turns of one transcript as role and text.

    Only the marker that opens a turn and the empty lines between turns are left out; all other text stays as it is.
    """
    lines = (text or "").split("\n")
    markers = _markers(lines)
    rows, numbers = _features(lines, markers)
    turns: list[dict] = []
    for number, state in zip(numbers, model.states(rows).tolist() if len(rows) else ()):
        role, (kind, start) = state // 2, markers[number]
        if state % 2 == 0 or not turns or turns[-1]["role"] != ROLES[role]:
            cut = start if kind == 1 + role else 0
            turns.append({"role": ROLES[role], "text": [lines[number][cut:]] if lines[number][cut:].strip() else []})
        else:
            between = lines[last + 1:number] if turns[-1]["text"] else []
            turns[-1]["text"] += [*between, lines[number]]
        last = number
    return [{"role": turn["role"], "text": "\n".join(turn["text"])} for turn in turns]


def format_transcripts(transcripts: DataFrame, model: RoleModel, text_col: str = "text") -> DataFrame:
    """The transcripts with `turns` (role and text) and `rendered` added.

    Every turn is rendered as `<|role|>`, a newline and its text. A null, empty or blank transcript
    has no turns and an empty rendering. Columns of these two names are replaced.
    """
    kept = [c for c in transcripts.columns if c not in ("turns", "rendered")]

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def parse(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([parse_turns(text.as_py(), model) for text in texts], kind)

    rendered = F.array_join(F.transform("turns", lambda turn: F.concat(
        F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"])), "\n")
    return (transcripts.withColumn("turns", parse(F.col(text_col))).withColumn("rendered", rendered)
            .select(*kept, "turns", "rendered"))
