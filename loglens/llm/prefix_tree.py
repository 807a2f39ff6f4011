"""The tree of shared beginnings of conversations: which first turns many of them have in common, and what that saves.

Every turn becomes a number, every conversation a row of numbers. Range shards of the sorted rows are worked on apart.
In a shard, rows are padded to a matrix, some columns at a time, and sorted by `lexsort`. Where a column or one before it
changes from one row to the next, a node starts; `reduceat` adds up the rows of each. Neighbouring shards share only
the nodes on one path, those of the turns that the last row of one and the first of the next begin with. These are put
together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import stored

TURNS_PER_SHARD = 2_000_000
_COLUMNS = 16  # turns that are padded and sorted at a time
_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_EDGES = "shard int, key string, parent_key string"


@dataclass
class _Level:
    """The nodes of one depth in a shard, in order of their turns."""

    parent: np.ndarray
    turn: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    size: np.ndarray
    ends: dict[int, np.ndarray] = field(default_factory=dict)


def _levels(ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, sizes: np.ndarray) -> list[_Level]:
    """All nodes of a shard, from the root downwards; `turns` and `sizes` hold the rows one after another."""
    offsets = np.cumsum(lengths) - lengths
    rows = np.argsort(ids, kind="stable")
    root = np.zeros(1, dtype=np.int64)
    levels = [_Level(root - 1, root, ids[rows[:1]], root + len(ids), root)]
    levels[0].ends = _ended(ids, lengths, rows, np.zeros(len(rows), dtype=np.int64), 0)
    node = np.zeros(len(rows), dtype=np.int64)
    while True:
        depth = len(levels) - 1
        longer = lengths[rows] > depth
        rows, node = rows[longer], node[longer]
        if not len(rows):
            return levels
        columns = depth + np.arange(min(_COLUMNS, int(lengths[rows].max()) - depth))
        place = offsets[rows][:, None] + columns
        matrix = np.where(columns < lengths[rows][:, None], turns[np.minimum(place, len(turns) - 1)], -1)
        order = np.lexsort((ids[rows], *matrix.T[::-1], node))
        rows, node, matrix = rows[order], node[order], matrix[order]
        changes = np.ones((len(rows), 1 + len(columns)), dtype=bool)
        changes[1:, 0] = node[1:] != node[:-1]
        changes[1:, 1:] = matrix[1:] != matrix[:-1]
        changes = np.logical_or.accumulate(changes, axis=1)
        for column in range(len(columns)):
            starts = np.flatnonzero(changes[:, column + 1])
            real = matrix[starts, column] >= 0  # rows that have ended lie between the nodes
            first = starts[real]
            levels.append(_Level(
                node[first], matrix[first, column], np.minimum.reduceat(ids[rows], starts)[real],
                np.diff(starts, append=len(rows))[real], sizes[offsets[rows[first]] + depth + column]))
            node = np.where(matrix[:, column] >= 0, (np.cumsum(real) - 1)[np.cumsum(changes[:, column + 1]) - 1], -1)
            levels[-1].ends = _ended(ids, lengths, rows, node, depth + column + 1)


def _ended(ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, node: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    """For each node that is a whole conversation: the ids of these conversations, in order."""
    here = lengths[rows] == depth
    nodes, starts = np.unique(node[here], return_index=True)
    return dict(zip(nodes.tolist(), np.split(ids[rows[here]], starts[1:])))


def _path_keys(levels: list[_Level], side: int, depth: int) -> list[str]:
    """A key for each node on the first (0) or last (-1) path of a shard, down to a depth."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.hexdigest()] if depth >= 0 else []
    for level in levels[1:depth + 1]:
        state.update(int(level.turn[side]).to_bytes(8, "little"))
        keys.append(state.copy().hexdigest())
    return keys


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _shard_nodes(group: pa.Table) -> pa.Table:
    """The nodes of one shard; those that a neighbour shares get a key and count only what lies in this shard."""
    before, after, shard = (group[name][0].as_py() for name in ("before", "after", "shard"))
    ids, lengths = group["id"].to_numpy(), pc.list_value_length(group["path"]).to_numpy().astype(np.int64)
    levels = _levels(ids, lengths, pc.list_flatten(group["path"]).to_numpy(), pc.list_flatten(group["sizes"]).to_numpy().astype(np.int64))
    shared = (_path_keys(levels, 0, before), _path_keys(levels, -1, after))
    keys = [{} for _ in levels]
    for depth, key in enumerate(shared[0]):
        keys[depth][0] = key
    for depth, key in enumerate(shared[1]):
        keys[depth][len(levels[depth].turn) - 1] = key

    below, found = None, []
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        count = len(level.turn)
        starts, stops = np.ones(count, dtype=np.int64), np.ones(count, dtype=np.int64)
        starts[0], stops[-1] = depth > before, depth > after
        children, leaves, saved = np.zeros((3, count), dtype=np.int64)
        childless = np.ones(count, dtype=bool)
        if below is not None:
            parent, *sums = below
            childless[parent] = False
            for total, part in zip((children, leaves, saved), sums):
                np.add.at(total, parent, part)
        leaves += childless * stops
        saved += (level.n_convs - starts) * level.size
        parents = levels[depth - 1].conv_id[level.parent] if depth else None
        ends = [_joined(level.ends[node]) if node in level.ends else "" for node in range(count)]
        found.append(pa.table({
            "conv_id": level.conv_id, "depth": np.full(count, depth), "parent_conv_id": pa.array(parents, pa.int64()) if depth else pa.nulls(count, pa.int64()),
            "n_convs": level.n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends": pa.array([text if node in keys[depth] else hashlib.sha256(text.encode()).hexdigest() for node, text in enumerate(ends)], pa.string()),
            "shard": pa.array([shard] * count, pa.int32()), "key": pa.array([keys[depth].get(node) for node in range(count)], pa.string()),
            "parent_key": pa.array([keys[depth - 1].get(node) for node in level.parent.tolist()] if depth else [None], pa.string())}))
        below = level.parent, starts, leaves, saved
    return pa.concat_tables(found)


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of shared nodes, which come by key and in order of their shards."""
    node, state = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": state.hexdigest()}], schema)

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if node and node["key"] == part["key"]:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            else:
                if node:
                    yield finished()
                node, state, some = part, hashlib.sha256(), False
            if part["ends"]:
                state.update((("," if some else "") + part["ends"]).encode())
                some = True
    if node:
        yield finished()


def _turns_in_common(a: Column, b: Column) -> Column:
    """With how many equal turns two rows begin; -1 if there is no such row."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.coalesce(F.when(differs == 0, F.size(a)).otherwise(differs - 1), F.lit(-1)).cast("int")


def prefix_tree(
    conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", turns_per_shard: int = TURNS_PER_SHARD,
) -> DataFrame:
    """One row per node: a distinct sequence of first turns (role, text) of at least one conversation.

    `turns` is an array of (role, text) in order; a null role or text counts as empty, a null array as one without turns.
    The root has depth 0. A node's members are the conversations that start with it.

    - conv_id: the smallest member; parent_conv_id: that of the node one turn up, null for the root.
    - n_convs: members; n_children: different next turns; n_leaves: nodes without children at or below the node.
    - saved_tokens: characters that need not be stored or computed again if each node at or below is kept once.
    - ends_sha256: digest of the ids, in order and joined by commas, of the members that have no further turn.

    Ids are integers; rows without one are left out. Rows that share an id are members on their own. An empty
    table has no nodes. Turns are compared by 63-bit hashes.
    """
    def per_turn(value) -> Column:
        return F.coalesce(F.transform(turns_col, value), F.array())

    empty = F.lit("")
    rows = stored(conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        per_turn(lambda t: F.shiftrightunsigned(F.xxhash64(F.coalesce(t["role"], empty), F.coalesce(t["text"], empty)), 1))
        .cast("array<long>").alias("path"),
        per_turn(lambda t: F.length(F.coalesce(t["text"], empty))).cast("array<int>").alias("sizes")), "conversations")
    n_turns = rows.agg(F.coalesce(F.sum(F.size("path") + 1), F.lit(0))).first()[0]
    count = max(n_turns // turns_per_shard + 1, int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = stored(rows.repartitionByRange(count, "path", "id").withColumn("shard", F.spark_partition_id()), "shards")

    row, in_order = F.struct("path", "id"), Window.orderBy("shard")  # one row for each shard
    borders = shards.groupBy("shard").agg(F.min(row)["path"].alias("first"), F.max(row)["path"].alias("last")).select(
        "shard", _turns_in_common(F.lag("last").over(in_order), F.col("first")).alias("before"),
        _turns_in_common(F.col("last"), F.lead("first").over(in_order)).alias("after"))
    nodes = stored(shards.join(borders, "shard").groupBy("shard").applyInArrow(_shard_nodes, f"{_NODES}, ends string, {_EDGES}"), "nodes")

    shared = (nodes.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "shard")
              .mapInArrow(_put_together, nodes.schema).checkpoint())
    complete = nodes.where("key IS NULL").unionByName(shared)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    found = complete.where("parent_key IS NULL").unionByName(
        complete.join(parents, "parent_key").withColumn("parent_conv_id", F.col("shared_parent")).drop("shared_parent"))
    return found.select(*[name.split()[0] for name in _NODES.split(", ")], F.col("ends").alias("ends_sha256"))
