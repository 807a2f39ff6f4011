"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a MinHash signature. Texts
   with equal sets are one node from here on.
2. Signatures are cut into bands; nodes that agree on a band share a bucket.
3. Candidate pairs are compared one batch of signature values at a time. A pair
   leaves as soon as the posterior probability that its similarity reaches the
   threshold falls under the chosen miss probability.
4. The survivors are compared on their full shingle sets, in integers.
5. Links join nodes into components; each component keeps its smallest id.

A bucket is never expanded into all its pairs. Its members are first compared
with its smallest node. Only members that are then outside the bucket's largest
component are compared with the rest of it, block by block within tasks, so that
no link between two components is missed, however large the group of copies is,
and no pair but a link becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.components import connected_components
from loglens.llm.hashing import folded_words, mix, shingles, word_hashes
from loglens.llm.tables import stored

BANDS = 32
ROWS_PER_BAND = 4
BATCH = 32
BLOCK_SIZE = 2**18  # shingles and signature values of the texts that a task compares with as many others
MISS_PROBABILITY = 1e-6
PAIRS_PER_PART = 256  # pairs of one leader that are compared together, about

_SIZE = BANDS * ROWS_PER_BAND
_RANDOM = np.random.default_rng(7)
_FACTORS = (_RANDOM.integers(1, 2**62, _SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_OFFSETS = _RANDOM.integers(1, 2**63, _SIZE, dtype=np.uint64)[:, None]
_SHINGLES_AT_ONCE = 2048


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of 64-bit items."""
    smallest = np.full(_SIZE, 2**32 - 1, dtype=np.uint64)
    for start in range(0, len(items), _SHINGLES_AT_ONCE):
        block = items[start:start + _SHINGLES_AT_ONCE]
        hashed = block * _FACTORS
        hashed += _OFFSETS
        np.minimum(smallest, hashed.min(axis=1) >> np.uint64(32), out=smallest)
    return smallest.astype(np.uint32).view(np.int32)


def least_agreements(percent: int, miss_probability: float, size: int = _SIZE, batch: int = BATCH) -> dict[int, int]:
    """After so many compared values, the fewest that must agree for a pair to stay.

    With a flat prior, the similarity after k agreements in m has a beta
    posterior; its tail above t equals the chance of at most k successes in m + 1
    draws of probability t.
    """
    t = percent / 100
    least = {}
    for m in range(batch, size + 1, batch):
        tail, k = 0.0, -1
        while tail < miss_probability and k < m:
            k += 1
            tail += comb(m + 1, k) * t**k * (1 - t) ** (m + 1 - k)
        least[m] = k
    return least


def _agreeing(left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """The rows of two aligned signature tables that stay after all batches."""
    alive, agreed, seen = np.arange(len(left)), np.zeros(len(left), dtype=np.int64), 0
    for compared, needed in least.items():
        agreed = agreed + (left[alive, seen:compared] == right[alive, seen:compared]).sum(axis=1)
        stays = agreed >= needed
        alive, agreed, seen = alive[stays], agreed[stays], compared
    return alive


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, percent: int = 75,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Per document: id, n_shingles, component_id and kept.

    Words are what stands between ASCII white space, with A-Z in lower case. Two
    documents are linked when 100 * intersection >= percent * union of their
    distinct shingles of `ngram` words; a shorter text is one shingle. The
    component id is the smallest id reachable over links, `kept` marks the row
    that carries it. A null, empty or blank text has no shingle and no link.
    Rows that share an id count as one document in the links and each return a
    row; a row with a null id is linked with nothing, has a null component and is
    kept. Other columns are ignored, an empty table gives an empty result.

    A pair at the threshold itself shares no band with a probability of 5e-6,
    and less the more alike it is.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType
    signed = _signed(rows, id_type, ngram).checkpoint()

    sets = ["set_a", "set_b", "n_shingles"]
    classes = (signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*sets)
               .agg(F.min("id").alias("node"), F.first("signature").alias("signature")).checkpoint())
    buckets = classes.select("node", "n_shingles", F.posexplode(_band_keys()).alias("band", "bucket"))
    shared = (buckets.join(buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n"))
                           .where("n > 1"), "bucket").checkpoint())
    texts = stored(rows.join(shared.select(F.col("node").alias("id")).distinct(), "id", "left_semi"), "texts")

    signatures = classes.select("node", "signature")

    led = (shared.where("node <> leader").groupBy(F.col("leader").alias("a"), F.col("node").alias("b")).agg(F.max("n").alias("n"))
           .select("a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / PAIRS_PER_PART)).alias("part")))
    likely = _likely(led, signatures, id_type, percent, miss_probability).checkpoint()
    first = _exact(likely, texts, id_type, ngram, percent).checkpoint()
    located = (shared.join(connected_components(first), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    more = _links_in_blocks(_blocks(located), signatures, texts, id_type, ngram, percent, miss_probability).checkpoint()
    linked = connected_components(first.unionByName(more))

    membership = (classes.select(*sets, "node").join(linked, "node", "left")
                  .select(*sets, F.coalesce("component", "node").alias("component_id")))
    return (signed.select("id", *sets).join(membership, sets, "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without those whose component keeps another one; columns as given.

    If ids repeat, each text is judged under a number made of its id and its hash, so that none is lost to another
    with the same id; of rows that are equal in both, one stays. Rows without an id all stay. An empty table gives an empty result.
    """
    ids = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count()
    if ids.where("count > 1").isEmpty():
        return _without_copies(docs, id_col, text_col, options)
    number = F.shiftrightunsigned(F.xxhash64(text_col), 4)  # below 2^60
    integral = isinstance(docs.schema[id_col].dataType, T.IntegralType)
    key = (F.col(id_col).cast("decimal(19,0)") * F.lit(2**60).cast("decimal(19,0)") + number if integral
           else F.concat(F.col(id_col).cast("string"), F.lit("\n"), F.lpad(number.cast("string"), 19, "0")))
    keyed = docs.withColumn("__row", key.cast("decimal(38,0)") if integral else key)
    kept = _without_copies(keyed, "__row", text_col, options)
    return kept.where("__row IS NULL").unionByName(kept.where("__row IS NOT NULL").dropDuplicates(["__row"])).select(docs.columns)


def _without_copies(docs: DataFrame, id_col: str, text_col: str, options: dict) -> DataFrame:
    copies = near_duplicate_groups(docs, id_col, text_col, **options).where("NOT kept").select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def _band_keys():
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    return F.transform(bands, lambda i: F.xxhash64(i, F.slice("signature", i * ROWS_PER_BAND + 1, ROWS_PER_BAND)))


def _signed(rows: DataFrame, id_type: T.DataType, ngram: int) -> DataFrame:
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()), T.StructField("signature", T.ArrayType(T.IntegerType())),
    ])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, others, signatures = [], [], [], []
            for text in batch.column(1):
                items = shingles(word_hashes(folded_words(text.as_py())), ngram)
                counts.append(len(items))
                sums.append(int(mix(items).sum(dtype=np.uint64).view(np.int64)))
                others.append(int(mix(items + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                signatures.append(signature(items))
            values = pa.array(np.concatenate(signatures) if signatures else np.empty(0, np.int32), pa.int32())
            offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * _SIZE)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(others, pa.int64()), pa.ListArray.from_arrays(offsets, values)], schema.names)

    return rows.mapInArrow(sign, schema)


def _blocks(located: DataFrame) -> DataFrame:
    """(bucket, low, high, block, band, node, component): which blocks of a bucket are compared, and their nodes.

    The leader of a bucket has met all others already. What remains is split into
    the component with the most shingles and the strays, and each of the two into
    blocks of limited size. Strays meet all blocks, the main component only strays.
    """
    others = located.where("node <> leader")
    weights = others.groupBy("bucket", "component").agg(F.sum(F.col("n_shingles") + _SIZE).alias("weight"))
    mixed = (weights.groupBy("bucket")
             .agg(F.max_by("component", "weight").alias("main"), F.max("weight").alias("most"), F.sum("weight").alias("all"))
             .where("most < all")
             .select("bucket", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK_SIZE).alias("n_stray"),
                     F.ceil(F.col("most") / BLOCK_SIZE).alias("n_main")))
    stray, place = F.col("component") != F.col("main"), F.xxhash64("node")
    return (others.join(mixed, "bucket")
            .withColumn("block", F.when(stray, F.pmod(place, "n_stray")).otherwise(F.col("n_stray") + F.pmod(place, "n_main")))
            .withColumn("other", F.explode(F.sequence(
                F.lit(0).cast("long"), F.col("n_stray") - 1 + F.when(stray, F.col("n_main")).otherwise(0))))
            .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "band", "node", "component"))


def _links_in_blocks(
    blocks: DataFrame, signatures: DataFrame, texts: DataFrame, id_type: T.DataType, ngram: int, percent: int, miss: float,
) -> DataFrame:
    """The links between the nodes of two blocks that are in different components.

    A pair is compared in the first band that it shares. Only links leave the task.
    """
    least = least_agreements(percent, miss)

    def compare(group: pa.Table) -> pa.Table:
        block, low, high, band = (group[name].to_numpy() for name in ("block", "low", "high", "band"))
        component = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
        signed = group["signature"].combine_chunks().flatten().to_numpy().reshape(-1, _SIZE)
        right = np.flatnonzero(block == high)
        likely = {}
        for row in np.flatnonzero(block == low):
            others = right[component[right] != component[row]]
            others = others[others > row] if low[0] == high[0] else others
            others = others[_agreeing(np.broadcast_to(signed[row], (len(others), _SIZE)), signed[others], least)]
            shared = (signed[others] == signed[row]).reshape(-1, BANDS, ROWS_PER_BAND).all(axis=2)
            others = others[shared.argmax(axis=1) == band[0]]
            if len(others):
                likely[row] = others
        links = _exact_links(likely, group["text"], ngram, percent)
        return pa.table({"a": group["node"].take(pa.array([a for a, _ in links], pa.int64())),
                         "b": group["node"].take(pa.array([b for _, b in links], pa.int64()))})

    return (blocks.join(signatures, "node").join(texts.withColumnRenamed("id", "node"), "node")
            .groupBy("bucket", "low", "high").applyInArrow(compare, _pair_schema(id_type)))


def _exact_links(likely: dict[int, np.ndarray], texts: pa.ChunkedArray, ngram: int, percent: int) -> list[tuple[int, int]]:
    """Which of the likely partners of each row are linked with it, by their full sets."""
    if not likely:
        return []
    rows = np.unique(np.concatenate([*likely.values(), np.fromiter(likely, dtype=np.int64)]))
    sets = [shingles(word_hashes(folded_words(texts[int(row)].as_py())), ngram) for row in rows]
    sizes = np.array([len(items) for items in sets])
    ends = np.cumsum(sizes)
    distinct, items = np.unique(np.concatenate(sets), return_inverse=True)
    marked, links = np.zeros(len(distinct), dtype=np.int64), []
    for row, others in likely.items():
        at, partners = np.searchsorted(rows, row), np.searchsorted(rows, others)
        own = items[ends[at] - sizes[at]:ends[at]]
        marked[own] = 1
        common = np.add.reduceat(marked[items], ends - sizes)[partners]
        marked[own] = 0
        linked = (common > 0) & (100 * common >= percent * (sizes[at] + sizes[partners] - common))
        links += [(int(row), int(other)) for other in others[linked]]
    return links


def _pair_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])


def _side_by_side(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b, part) with the value of each node (id, value).

    A leader may have very many pairs, so its value goes once to each part of them, and they are spread over tasks.
    """
    leaders = pairs.select("a", "part").distinct().join(nodes.select(F.col("id").alias("a"), F.col("value").alias("value_a")), "a")
    return (pairs.join(nodes.select(F.col("id").alias("b"), F.col("value").alias("value_b")), "b")
            .join(leaders, ["a", "part"]).select("a", "b", "part", "value_a", "value_b"))


def _likely(pairs: DataFrame, signatures: DataFrame, id_type: T.DataType, percent: int, miss: float) -> DataFrame:
    least = least_agreements(percent, miss)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(-1, _SIZE) for i in (3, 4))
            yield batch.select([0, 1, 2]).take(pa.array(_agreeing(left, right, least)))

    both = _side_by_side(pairs, signatures.select(F.col("node").alias("id"), F.col("signature").alias("value")))
    return both.mapInArrow(prune, _pair_schema(id_type).add("part", T.LongType()))


def _exact(pairs: DataFrame, texts: DataFrame, id_type: T.DataType, ngram: int, percent: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.empty(0, dtype=np.uint64)
        for batch in batches:
            linked = []
            for row in range(batch.num_rows):
                text = batch.column(3)[row].as_py()
                if text != last:
                    last, left = text, shingles(word_hashes(folded_words(text)), ngram)
                right = shingles(word_hashes(folded_words(batch.column(4)[row].as_py())), ngram)
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(common > 0 and 100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return _side_by_side(pairs, texts.withColumnRenamed("text", "value")).mapInArrow(compare, _pair_schema(id_type)).distinct()
