"""Remove passages that repeat an earlier one anywhere in the corpus, byte by byte.

Every string of `LENGTH` bytes that starts somewhere earlier in the corpus is found. This is the question that a
suffix array answers by sorting all suffixes. Here, suffixes are sorted only at anchors: each string of
`LENGTH` bytes has one, the position of its smallest `GRAM`-gram, which is the same in all its occurrences.

1. The strings around an anchor fall into the bucket of its gram. Repeats among the texts that a task reads together
   are settled at once.
2. Buckets are refined by the identifiers of the strings at later offsets: longer identifiers are made
   from two shorter ones, each used for all offsets. Anchors whose surroundings agree altogether are settled, the first
   of them being the original. So are anchors that are alone in their bucket.
3. Only where a bucket has different surroundings, at the edges of passages, are the single strings
   compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import stored

LENGTH = 100
GRAM = 24
_REACH = LENGTH - GRAM  # farthest anchor from the start of its string
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(29)
_POSITION = np.uint64(2**24 - 1)
_STARTS_AT_ONCE = 2**23
_BYTES_AT_ONCE = 2**25


def _refined(near: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings from those at a position and at a later offset."""
    later = later[offset:]
    joined = (near[:len(later)] * _A + later) * _B
    joined ^= joined >> _SHIFT
    return joined


def string_ids(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position, the identifiers of the GRAM and of the LENGTH bytes that start there."""
    ids = {1: _VALUES[data]}
    for size in (1, 2, 4, 8, 16, 32):
        ids[2 * size] = _refined(ids[size], ids[size], size)
    return _refined(ids[16], ids[8], 16), _refined(ids[64], ids[64], LENGTH - 64)


def _anchors(grams: np.ndarray) -> np.ndarray:
    """For the start of every string, the leftmost position of its smallest gram.

    Grams are ordered by their upper bits, with the position in the lower ones.
    """
    found = []
    for start in range(0, len(grams) - _REACH, _STARTS_AT_ONCE):
        part = grams[start:start + _STARTS_AT_ONCE + _REACH]
        smallest, width = (part & ~_POSITION) | np.arange(len(part), dtype=np.uint64), 1
        while width < _REACH + 1:
            step = min(width, _REACH + 1 - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        found.append((smallest & _POSITION).astype(np.int64) + start)
    return np.concatenate(found)


def _regions(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per anchor: its gram, an identifier of all that surrounds it, and the first and last start of its strings."""
    grams, strings = string_ids(data)
    anchors = _anchors(grams)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.concatenate((first[1:], [len(anchors)])) - 1
    around = (strings[first] * _A + strings[last]) * _B + (anchors[first] - first).astype(np.uint64) * _A + (last - first).astype(np.uint64)
    return grams[anchors[first]], around, first, last


def _distinct_regions(keys: pa.RecordBatch, found: dict[int, tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The regions of some rows, given in order of the corpus; those that repeat one of an earlier row are joined into runs.

    So a passage that very many texts hold, or one text very often, reaches its bucket once for each call.
    """
    grams, around, first, last = (np.concatenate(parts) for parts in zip(*found.values()))
    row = np.repeat(np.fromiter(found, dtype=np.int64), [len(parts[0]) for parts in found.values()])
    repeats = np.ones(len(row), dtype=bool)
    repeats[np.unique(around, return_index=True)[1]] = False
    follows = np.concatenate(([False], repeats[1:] & repeats[:-1] & (row[1:] == row[:-1])))
    starts, stops = np.flatnonzero(~follows), np.flatnonzero(~np.concatenate((follows[1:], [False])))
    return pa.RecordBatch.from_arrays(
        [*keys.take(pa.array(row[starts])).columns, *(pa.array(values[starts].view(np.int64)) for values in (grams, around)),
         pa.array(first[starts]), pa.array(last[stops]), pa.array(repeats[starts])],
        ["id", "row", "gram", "around", "first", "last", "repeats"])


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(id_col, text_col).alias("row")


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before in any of the columns."""
    return np.concatenate(([True], np.logical_or.reduce([values[1:] != values[:-1] for values in columns])))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, row, first, last): runs of starts of 100-byte strings that also start earlier.

    Earlier means in a document with a smaller id (null first), or further ahead in the same one. Texts are taken as UTF-8;
    strings never cross documents. Null and shorter texts have none. Texts that share an id are told apart by `row`, a hash
    of both, and ordered by it; rows that are equal in both are taken for one.
    """
    rows = docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col), F.col(text_col).alias("text")).where(
        f"octet_length(text) >= {LENGTH}")
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = {}, 0
            keys = batch.select([0, 1])
            order = pc.sort_indices(keys, [("id", "ascending"), ("row", "ascending")], null_placement="at_start").to_numpy()
            for row in order[_changes(keys.column(1).to_numpy()[order])].tolist() if len(order) else ():
                data = _bytes(batch.column(2)[row].as_py())
                found[row] = _regions(np.frombuffer(data, dtype=np.uint8))
                size += len(data)
                if size > _BYTES_AT_ONCE:
                    yield _distinct_regions(keys, found)
                    found, size = {}, 0
            if found:
                yield _distinct_regions(keys, found)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mark originals whose bucket has other surroundings as open, and drop those without."""
        held = None  # the last original of a batch waits for the next one
        for batch in batches:
            repeats = batch.column(6)
            yield _settled(batch, repeats.to_numpy(zero_copy_only=False), np.zeros(batch.num_rows, dtype=bool))
            batch = batch.filter(pc.invert(repeats))
            if not batch.num_rows:
                continue
            batch = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            batch = batch.filter(pa.array(_changes(*(batch.column(i).to_numpy() for i in (1, 2, 4)))))  # copies of one row
            grams, around = (batch.column(i).to_numpy() for i in (2, 3))
            same_gram = np.concatenate(([False], grams[1:] == grams[:-1]))
            original = ~same_gram | np.concatenate(([True], around[1:] != around[:-1]))
            if held is not None:
                original[0], same_gram[0] = True, held_shares
            leaders = np.flatnonzero(original)
            shares = same_gram[leaders]
            shares[:-1] |= same_gram[leaders[1:]]
            final = leaders[-1]
            is_open = np.zeros(len(grams), dtype=bool)
            is_open[leaders] = shares
            out = ~original | is_open
            out[final] = False
            held, held_shares = batch.slice(final, 1), bool(same_gram[final])
            yield _settled(batch, out, is_open)
        if held is not None:
            yield _settled(held, np.array([held_shares]), np.array([held_shares]))

    schema = f"id {id_type}, row long, gram long, around long, first long, last long, repeats boolean"
    place = F.when(F.col("repeats"), F.xxhash64("row", "first")).otherwise(F.col("gram"))
    settled = stored(rows.mapInArrow(cut, schema).repartition(place).sortWithinPartitions("gram", "around", "id", "row", "first")
                     .mapInArrow(settle, f"id {id_type}, row long, gram long, first long, last long, is_open boolean"), "anchors")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_column = batch.schema.field("id").type
            for row in batch.to_pylist():
                data = _bytes(row["text"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["id"]] * len(row["open"]), id_column), pa.array([row["row"]] * len(row["open"]), pa.int64()),
                     *(pa.array([region[name] for region in row["open"]], pa.int64()) for name in ("gram", "first")),
                     pa.array([data[region["first"]:region["last"] + LENGTH] for region in row["open"]], pa.binary())],
                    ["id", "row", "gram", "first", "data"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find strings seen before in their bucket; the rows come by bucket and in order of the corpus."""
        bucket, seen, last = None, np.empty(0, dtype=np.uint64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            places = [batch.column(i).to_numpy() for i in (1, 2, 3)]
            new = _changes(*places)
            new[0] = last != [values[0] for values in places]
            last = [values[-1] for values in places]
            batch = batch.filter(pa.array(new))  # of equal rows, only the first counts
            if not batch.num_rows:
                continue
            grams, firsts = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            regions = batch.column(4).to_pylist()
            counts = np.array([len(data) - LENGTH + 1 for data in regions])
            ends = np.cumsum([len(data) for data in regions])
            ids = string_ids(np.frombuffer(b"".join(regions), dtype=np.uint8))[1]
            row = np.repeat(np.arange(len(regions)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            ids = ids[within + (ends - counts - LENGTH + 1)[row]]
            _, earliest, which = np.unique(ids, return_index=True, return_inverse=True)
            repeats = earliest[which] != np.arange(len(ids))
            if bucket == grams[0]:
                repeats |= np.isin(ids, seen)
            else:
                seen = seen[:0]
            ours = ids[grams[row] == grams[-1]]
            seen = np.unique(np.concatenate((seen, ours))) if bucket == grams[-1] or not len(seen) else np.unique(ours)
            bucket = grams[-1]
            starts = np.flatnonzero(repeats & ~(np.concatenate(([False], repeats[:-1])) & (within > 0)))
            stops = np.flatnonzero(repeats & ~(np.concatenate((repeats[1:], [False])) & (np.concatenate((within[1:], [0])) > 0)))
            yield pa.RecordBatch.from_arrays(
                [*batch.select([0, 1]).take(pa.array(row[starts])).columns, pa.array(firsts[row[starts]] + within[starts]),
                 pa.array(firsts[row[starts]] + within[stops])], ["id", "row", "first", "last"])

    wanted = settled.where("is_open").groupBy("row").agg(F.collect_list(F.struct("gram", "first", "last")).alias("open"))
    edges = (rows.join(wanted, "row").mapInArrow(strings, f"id {id_type}, row long, gram long, first long, data binary")
             .repartition("gram").sortWithinPartitions("gram", "id", "row", "first")
             .mapInArrow(compare, f"id {id_type}, row long, first long, last long"))
    return settled.where("NOT is_open").select("id", "row", "first", "last").unionByName(edges).withColumnRenamed("id", id_col)


def _settled(batch: pa.RecordBatch, out: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
    chosen = batch.filter(pa.array(out))
    return pa.RecordBatch.from_arrays(
        [*(chosen.column(i) for i in (0, 1, 2, 4, 5)), pa.array(is_open[out])], ["id", "row", "gram", "first", "last", "is_open"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_bytes, the removed `spans` (start, end) and the `kept` bytes.

    Every byte goes that a 100-byte string covers which also starts earlier. Strings are judged on the input, not on
    what is left. A cut can fall inside a character, so `kept` is binary. Null texts count as empty. Texts that share an
    id, or have none, are judged apart. Of rows that are equal in id and text, all but one count as copies of that one.
    An empty table gives an empty result.
    """
    runs = repeated_passages(docs, id_col, text_col).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.octet_length("text") - LENGTH).cast("long").alias("last")))
    # The join has brought equal rows together, so that numbering them moves nothing.
    is_copy = (F.row_number().over(Window.partitionBy("row").orderBy("row")) > 1) & (F.octet_length("text") >= LENGTH)
    rows = (docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col), F.col(text_col).alias("text"))
            .join(runs, "row", "left").withColumn("is_copy", is_copy).withColumn("runs", F.when(F.col("is_copy"), whole).otherwise(F.col("runs"))))
    id_type = rows.schema["id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for row in range(batch.num_rows):
                data = _bytes(batch.column(1)[row].as_py())
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for run in batch.column(2)[row].as_py() or ():
                    change[run["first"]] += 1
                    change[run["last"] + LENGTH] -= 1
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                sizes.append(len(data))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "spans", "kept"])

    return (rows.select("id", "text", "runs")
            .mapInArrow(remove, f"id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_col))
