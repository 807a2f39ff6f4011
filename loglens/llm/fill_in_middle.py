"""Turn documents into fill-in-the-middle training texts by moving pieces, not bytes.

A text is a piece table: a list of descriptors (buffer, start, end) over two buffers that never change, the bytes of the
document and the sentinels. Cutting splits a descriptor, an arrangement puts the descriptors in a new order with sentinels
between them, and the inverse order restores the document. A digest reads the descriptors one after another, so it needs no
copy of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Piece = tuple[int, int, int]

TEXT, MARKS = 0, 1
SENTINELS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: The parts of a document in the order in which a form writes them.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
_READING_ORDER = ("prefix", "middle", "suffix")
_MARK_BYTES = b"".join(SENTINELS.values())
_BLOCK = 2**20
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def unit_starts(data: np.ndarray) -> np.ndarray:
    """For every byte of a UTF-8 text: whether a run of ASCII letters or any other character starts there."""
    letters = _IS_LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return starts


def _offset(starts: np.ndarray, unit: int) -> int:
    """Where a unit starts, counted from 0; the end of the text for the one after the last."""
    for at in range(0, len(starts), _BLOCK):
        block = starts[at:at + _BLOCK]
        inside = int(np.count_nonzero(block))
        if unit < inside:
            return at + int(np.flatnonzero(block)[unit])
        unit -= inside
    return len(starts)


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after an offset; the one that holds it is split."""
    before, after = [], []
    for buffer, start, end in pieces:
        middle = min(max(start + at, start), end)
        before.append((buffer, start, middle))
        after.append((buffer, middle, end))
        at -= end - start
    return [p for p in before if p[1] < p[2]], [p for p in after if p[1] < p[2]]


def arrange(parts: dict[str, list[Piece]], form: str) -> list[Piece]:
    """The parts in the order of a form, each behind its sentinel."""
    pieces = []
    for part in FORMS[form]:
        start = _MARK_BYTES.index(SENTINELS[part])
        pieces += [(MARKS, start, start + len(SENTINELS[part])), *parts[part]]
    return pieces


def restore(output: bytes, form: str) -> list[Piece]:
    """The document as pieces of an output; its text has no sentinel, so the first one of each kind is meant."""
    if form not in FORMS:
        return [(TEXT, 0, len(output))]
    marks = [output.index(SENTINELS[part]) for part in FORMS[form]]
    ends = [*marks[1:], len(output)]
    parts = {part: (TEXT, mark + len(SENTINELS[part]), end) for part, mark, end in zip(FORMS[form], marks, ends)}
    return [parts[part] for part in _READING_ORDER]


def contents(pieces: list[Piece], text: bytes) -> Iterator[memoryview]:
    """The bytes of each piece, not copied."""
    buffers = (memoryview(text), memoryview(_MARK_BYTES))
    return (buffers[buffer][start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece], text: bytes) -> str:
    """SHA-256 of the text that the pieces describe, in lower-case hexadecimal."""
    state = hashlib.sha256()
    for content in contents(pieces, text):
        state.update(content)
    return state.hexdigest()


def _characters(pieces: list[Piece], data: np.ndarray) -> int:
    return sum(int(np.count_nonzero((data[start:end] & 0xC0) != 0x80)) for _, start, end in pieces)


def _transformed(text: bytes, draws: list[int], plain_percent: int, spm_percent: int) -> tuple:
    data = np.frombuffer(text, dtype=np.uint8)
    starts = unit_starts(data)
    units = int(np.count_nonzero(starts))
    whole = [(TEXT, 0, len(text))]
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in SENTINELS.values()):
        return units, "plain", None, None, text, digest(whole, text)
    first, second = sorted(_offset(starts, draw % (units + 1)) for draw in draws[:2])
    prefix, rest = cut(whole, first)
    middle, suffix = cut(rest, second - first)
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    pieces = arrange({"prefix": prefix, "middle": middle, "suffix": suffix}, form)
    return (units, form, _characters(prefix, data), _characters(middle, data), b"".join(contents(pieces, text)), digest(pieces, text))


def _draws(id_col: str, seed: int) -> Column:
    """Four numbers below 2^32 from a hash of the seed and the id."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
) -> DataFrame:
    """The documents with n_units, form, prefix_chars, middle_chars, output and output_sha256 added.

    A text is cut at two places between its units (runs of ASCII letters, and single other characters), which a hash of
    seed and id chooses, so reruns agree. `psm` writes prefix, suffix and middle, `spm` suffix, prefix and middle, each
    part behind its sentinel. A share of the texts stays `plain`, and so do texts that are empty or hold a sentinel;
    these have no prefix_chars and middle_chars. Null texts count as empty. Rows are judged on their own, so a
    repeated row gets the same result each time, and rows without an id are cut like an empty one. Columns of
    docs with one of the six names are replaced. An empty table gives an empty result.
    """
    added = ["n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    kind = pa.struct([("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                      ("output", pa.binary()), ("output_sha256", pa.string())])

    @F.arrow_udf("n_units long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")
    def transform(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rows = [_transformed(text.as_py() or b"", numbers.as_py(), plain_percent, spm_percent) for text, numbers in zip(texts, draws)]
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(kind)], fields=list(kind))

    kept = [c for c in docs.columns if c not in added]
    found = docs.select(*kept, transform(F.col(text_col).cast("binary"), _draws(id_col, seed)).alias("__found"))
    return found.select(*kept, "__found.*").withColumn("output", F.col("output").cast("string"))


def restore_documents(rows: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """The rows with `restored`, the original text, and restored_sha256 added, from an output and its form alone.

    A null output counts as empty. Columns of these two names are replaced.
    """
    @F.arrow_udf("restored binary, restored_sha256 string")
    def undo(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts, digests = [], []
        for output, form in zip(outputs, forms):
            data = output.as_py() or b""
            pieces = restore(data, form.as_py())
            texts.append(b"".join(contents(pieces, data)))
            digests.append(digest(pieces, data))
        return pa.StructArray.from_arrays([pa.array(texts, pa.binary()), pa.array(digests, pa.string())], ["restored", "restored_sha256"])

    kept = [c for c in rows.columns if c not in ("restored", "restored_sha256")]
    found = rows.select(*kept, undo(F.col(output_col).cast("binary"), F.col(form_col)).alias("__found"))
    return found.select(*kept, F.col("__found.restored").cast("string").alias("restored"), "__found.restored_sha256")
