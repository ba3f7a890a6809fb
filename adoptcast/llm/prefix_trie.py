"""Shared beginnings of conversations, as a trie with one node for each distinct sequence of first turns.

Each task inserts its conversations in batches into a z-fast trie: runs of turns without a branch are one compacted
node, hashed at its two-fattest depth, the one in its range that the largest power of two divides.  A conversation finds the
node where it leaves the trie by a binary search over such depths, so it looks up few nodes however long it is.  When a
batch is complete its edges are expanded to one row for each depth, and rows of equal prefixes are merged by Spark.

A prefix is named by the sum of its turns' digests, each taken with its depth.  Long conversations are therefore cut into
segments that any task can insert on its own, and a beginning that many conversations share reaches the shuffle
once a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.operators.scan import running_total
from adoptcast.session import materialize

SEGMENT = 64  # turns
BATCH_TURNS = 200_000
ENDS_BITS = 13  # ids in one range of this many bits are joined to one string at a time
_PARTS = ["d0", "d1", "d2", "d3"]


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class _Node:
    """Turns ``start`` to ``end`` (exclusive, inclusive) of ``keys``, without a branch between them."""

    __slots__ = ("start", "end", "keys", "sizes", "parent", "children", "smallest", "totals")

    def __init__(self, start, end, keys, sizes, parent, width):
        self.start, self.end, self.keys, self.sizes, self.parent = start, end, keys, sizes, parent
        self.children, self.smallest, self.totals = {}, None, [0] * width


class ZFastTrie:
    """Sequences given by the keys of their prefixes; ``keys[0]`` names what comes before the first turn.

    Every node sums the weights of all sequences that pass through it, and has their smallest id.
    """

    def __init__(self, width: int):
        self.width, self.roots, self.handles = width, {}, {}

    def _hash(self, node: _Node) -> None:
        self.handles[node.keys[two_fattest(node.start, node.end)]] = node

    def exit_node(self, keys: list) -> _Node:
        """The deepest node that the sequence enters, found by binary search over two-fattest depths."""
        last, node = len(keys) - 1, self.roots[keys[0]]
        low, high = 0, last
        while low < high:
            at = two_fattest(low, high)
            found = self.handles.get(keys[at])
            if found is None:
                high = at - 1
            elif found.end <= last and found.keys[found.end] == keys[found.end]:
                node, low = found, found.end
            else:
                return found
        return node.children.get(keys[node.end + 1], node) if node.end < last else node

    def insert(self, keys: list, sizes: list, owner: int, weights: list[int]) -> None:
        last = len(keys) - 1
        if keys[0] not in self.roots:
            self.roots[keys[0]] = _Node(-1, 0, keys, sizes, None, self.width)
        node = self.exit_node(keys)
        low, high = max(node.start, 0), min(node.end, last)
        while low < high:  # the last turn that both share
            at = (low + high + 1) // 2
            low, high = (at, high) if node.keys[at] == keys[at] else (low, at - 1)
        if low < node.end:  # it lies inside the node, which splits there
            upper = _Node(node.start, low, node.keys, node.sizes, node.parent, self.width)
            del self.handles[node.keys[two_fattest(node.start, node.end)]]
            upper.parent.children[node.keys[node.start + 1]] = upper
            upper.children[node.keys[low + 1]] = node
            node.start, node.parent = low, upper
            self._hash(upper)
            self._hash(node)
            node = upper
        if low < last:
            leaf = _Node(low, last, keys, sizes, node, self.width)
            node.children[keys[low + 1]] = leaf
            self._hash(leaf)
            node = leaf
        node.smallest = owner if node.smallest is None else min(owner, node.smallest)
        node.totals = [a + b for a, b in zip(node.totals, weights)]

    def expanded(self) -> Iterator[tuple]:
        """(first key, key, key before it, depth, size, smallest id, totals) for every depth of every node."""
        nodes = list(self.roots.values())
        for node in nodes:  # grows meanwhile: parents come before their children
            nodes.extend(node.children.values())
        for node in reversed(nodes):
            if node.parent is not None:
                up = node.parent
                up.smallest = node.smallest if up.smallest is None else min(up.smallest, node.smallest)
                up.totals = [a + b for a, b in zip(up.totals, node.totals)]
        for node in nodes:
            for depth in range(node.start + 1, node.end + 1):
                yield (node.keys[0], node.keys[depth], node.keys[depth - 1] if depth else None, depth,
                       node.sizes[depth - 1] if depth else 0, node.smallest, node.totals)


def numbered_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """All turns without their texts: ``conv_id``, ``position`` (from 1), ``digest`` of role and text, ``size`` of the text.

    Null roles and texts are empty; sizes are UTF-8 bytes.  Turns are in the order of their number, null first, then of role
    and text.  Rows without a conversation are left out.
    """
    turns = common.columns(conversations, conv_id=conv_col, turn=turn_col, role=role_col, text=text_col)
    turns = turns.where("conv_id is not null").fillna("", ["role", "text"]).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", F.substring("text", 1, 32).alias("head"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("digest"),
        F.octet_length("text").cast("long").alias("size"), F.lit(1).cast("long").alias("one"))
    before = running_total(turns, ["conv_id"], ["turn", "role", "head", "digest"], "one")
    return before.select("conv_id", (F.col("before") + 1).alias("position"), "digest", "size")


def _segments(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Segments (conv_id, first depth, key parts before it, digests and sizes of its turns); each conversation has one."""
    named = F.sha2(F.concat(F.encode(F.col("position").cast("string"), "UTF-8"), "digest"), 256)
    part = [F.conv(F.substring(named, 8 * i + 1, 8), 16, 10).cast("long").alias(p) for i, p in enumerate(_PARTS)]
    rows = turns.select("conv_id", "position", *part, "size")
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(ids.columns[0]).cast("long").alias("conv_id")).where("conv_id is not null"),
                                allowMissingColumns=True)
    first = F.coalesce(F.floor((F.col("position") - 1) / SEGMENT) * SEGMENT, F.lit(0))
    turn = F.when(F.col("position").isNotNull(), F.struct("position", *_PARTS, "size"))
    cut = rows.groupBy("conv_id", first.alias("first")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), *[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in _PARTS])
    earlier = Window.partitionBy("conv_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return cut.select("conv_id", "first", *[F.coalesce(F.sum(p).over(earlier), F.lit(0)).alias("from_" + p) for p in _PARTS],
                      *_PARTS, *[F.col("turns")[p].alias("turn_" + p) for p in [*_PARTS, "size"]])


def _merged_prefixes(segments: DataFrame, weights: list[str]) -> DataFrame:
    """For every prefix its key, its parent's, depth, size of the last turn, smallest member and the members' summed weights."""
    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, firsts, held = ZFastTrie(len(weights)), {}, 0

        def rows() -> pa.RecordBatch:
            out = []
            for start, key, before, depth, size, smallest, totals in trie.expanded():
                first = firsts[start]
                if depth or not first:  # a later segment's start belongs to the segment before
                    out.append((key, before, first + depth, size, smallest, *totals))
            kinds = [pa.binary(), pa.binary(), *[pa.int64()] * (3 + len(weights))]
            names = ["key", "parent", "depth", "size", "smallest", *weights]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

        for batch in batches:
            flat = {c: np.asarray(batch.column("turn_" + c).flatten()) for c in [*_PARTS, "size"]}
            lengths = np.asarray(batch.column("turn_size").value_lengths())
            ends = np.cumsum(lengths)
            digests = np.column_stack([flat[p] for p in _PARTS])
            befores = np.column_stack([np.asarray(batch.column("from_" + p)) for p in _PARTS])
            given = list(zip(*(batch.column(w).to_pylist() for w in weights)))
            for i, (owner, first) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("first").to_pylist())):
                turns = slice(ends[i] - lengths[i], ends[i])
                sums = np.cumsum(np.vstack([befores[i], digests[turns]]), axis=0).astype(">i8")
                keys = [s.tobytes() for s in sums]
                firsts[keys[0]] = first
                trie.insert(keys, flat["size"][turns].tolist(), owner, given[i])
                held += len(keys)
                if held > BATCH_TURNS:
                    yield rows()
                    trie, firsts, held = ZFastTrie(len(weights)), {}, 0
        if held:
            yield rows()

    summed = segments.mapInArrow(insert, "key binary, parent binary, depth long, size long, smallest long, "
                                 + ", ".join(f"{w} long" for w in weights))
    return summed.groupBy("key").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
                                     F.min("smallest").alias("conv_id"), *[F.sum(w).alias(w) for w in weights])


def _ends(conversations: DataFrame) -> DataFrame:
    """For every key the SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Ids are joined range by range, and a task takes in one range after another, so memory is bounded for any number of them.
    """
    ranges = (conversations.groupBy("key", F.shiftright("conv_id", ENDS_BITS).alias("range"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(key: bytes, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends"])

        now, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == now:
                    state.update(b",")
                else:
                    if now is not None:
                        done.append(written(now, state))
                    now, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if now is not None:
            yield written(now, state)

    return (ranges.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
            .mapInArrow(digests, "key binary, ends string"))


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has the columns of ``numbered_turns``; the first column of ``ids`` may name conversations without turns.
    Returns ``conv_id`` (the smallest conversation that starts so), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes below or here without children), ``saved_tokens`` (bytes of text that
    need not be repeated below or here if every node is stored once) and ``ends_sha256`` (of the conversations that
    end here).  No conversations give no rows.
    """
    spark = turns.sparkSession
    segments = materialize(_segments(turns, ids), spark, "conversation_segments")
    nodes = materialize(_merged_prefixes(segments.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"]), spark, "prefixes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), spark, "prefixes")
    # Each node is counted for its smallest member.  A subtree's sum is then the sum over its members, less what the
    # smallest of them has above the subtree.
    counted = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    weighted = segments.join(counted, "conv_id", "left").fillna(0, ["saved", "leaves"])
    below = _merged_prefixes(weighted, ["saved", "leaves"]).select("key", F.col("saved").alias("members_saved"), "leaves")
    above = running_total(nodes, ["conv_id"], ["depth"], "saved", "above")
    last = F.format_string("%016x" * len(_PARTS), *[F.sum(p) for p in _PARTS])
    ends = _ends(segments.groupBy("conv_id").agg(F.unhex(last).alias("key")))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (above.join(below, "key").join(ends, "key", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    (F.col("members_saved") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
