"""The trie of conversation openings: which turns are shared, and what sharing them saves.

A node is a distinct sequence of first turns. It is named by hashes of its
turns and their places, and later by the smallest conversation that starts with
it and its depth, which together tell nodes apart.

Totals over subtrees come by time-forward processing: nodes are sorted from
the deepest level up, and each sends its total to its parent through a priority
queue that spills to disk, so a parent finds all that its children sent when
its turn comes. Small subtrees are shards, processed side by side. What
remains above them are few branches, cut into bands of bounded depth; these are
processed once more across their roots, and then each within itself.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.running import in_order, with_running
from candlewick.session import ensure_checkpoint_dir, ship_code

#: A subtree with more than this share of all turns is above the shards.
SHARE = 1 / 1000
#: Levels in a band of what is above the shards.
BAND = 10_000
#: Messages that a queue holds in memory.
IN_MEMORY = 1_000_000


class Messages:
    """A priority queue of ``(receiver, *values)``; when full, it moves its messages to a file of their own, in order."""

    def __init__(self, in_memory: int = IN_MEMORY) -> None:
        self.heap: list[tuple] = []
        self.runs: dict[int, Iterator[tuple]] = {}
        self.in_memory = in_memory

    def send(self, receiver: tuple, values: tuple) -> None:
        heapq.heappush(self.heap, (receiver, values, -1))
        if len(self.heap) > self.in_memory + len(self.runs):
            self._spill()

    def _spill(self) -> None:
        own = sorted(m for m in self.heap if m[2] < 0)
        self.heap = [m for m in self.heap if m[2] >= 0]
        file = tempfile.TemporaryFile()
        for receiver, values, _ in own:
            pickle.dump((receiver, values), file)
        file.seek(0)
        run = len(self.runs)
        self.runs[run] = (pickle.load(file) for _ in range(len(own)))
        self.heap.append((*next(self.runs[run]), run))
        heapq.heapify(self.heap)

    def receive(self, receiver: tuple) -> Iterator[tuple]:
        """All values sent to a receiver; receivers must ask in their order."""
        while self.heap and self.heap[0][0] == receiver:
            _, values, run = self.heap[0]
            follower = next(self.runs[run], None) if run >= 0 else None
            if follower:
                heapq.heapreplace(self.heap, (*follower, run))
            else:
                heapq.heappop(self.heap)
            yield values


def _time_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to ``leaves`` and ``saved`` of each row what the rows below it sum to.

    Rows come from the largest ``level`` down, then by ``conv_id``; ``to_level``
    and ``to_conv`` name the row above, null if it isn't here.
    """
    queue = Messages()
    for batch in batches:
        leaves, saved = [], []
        names = ("level", "conv_id", "to_level", "to_conv", "leaves", "saved")
        for level, conv, to_level, to_conv, a, b in zip(*(batch.column(n).to_pylist() for n in names)):
            for x, y in queue.receive((-level, conv)):
                a, b = a + x, b + y
            if to_level is not None:
                queue.send((-to_level, to_conv), (a, b))
            leaves.append(a)
            saved.append(b)
        for name, values in (("leaves", leaves), ("saved", saved)):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield batch


def _summed(nodes: DataFrame) -> DataFrame:
    """Time-forward processing within each partition."""
    return nodes.sortWithinPartitions(F.col("level").desc(), "conv_id").mapInArrow(_time_forward, nodes.schema)


def _received(sent: DataFrame) -> DataFrame:
    """What each node receives from roots below it, as ``(conv_id, depth, more_leaves, more_saved)``."""
    totals = sent.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    return totals.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))


def _plus_received(nodes: DataFrame, sent: DataFrame) -> DataFrame:
    more = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
    both = nodes.join(_received(sent), ["conv_id", "depth"], "left")
    return both.select(*(more(c) if c in ("leaves", "saved") else F.col(c) for c in nodes.columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node's rows one after another, joined by commas; a node's rows come together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, text in zip(*(batch.column(n).to_pylist() for n in ("depth", "p", "q", "text"))):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["depth", "p", "q", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], ["depth", "p", "q", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node that conversations end with: the digest of their ids in order.

    Ids are sorted over the whole cluster and joined within each range, so a
    node with very many ends comes to its task as few long texts, one at a time.
    """
    node = [F.col("depth"), F.col("p"), F.col("q")]
    ranged = ends.repartitionByRange(*node, "conv_id").select(*node, "conv_id", F.spark_partition_id().alias("part"))
    joined = ranged.groupBy(*node, "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("text"))
    return joined.repartition(*node).sortWithinPartitions(*node, "part").mapInArrow(_digests, "depth long, p long, q long, ends_sha256 string")


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, the hashes ``p`` and ``q`` of the opening that it ends, and those of the one before it."""
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), *text]
    words = F.regexp_count(text[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    told = [F.col("conv_id"), F.xxhash64(*text).alias("a"), F.xxhash64(F.lit(1), *text).alias("b"), words.alias("words")]
    placed = with_running(in_order(turns.where("conv_id is not null"), order, told), "conv_id", {"depth": F.lit(1)})
    own = {"p": F.xxhash64("depth", "a"), "q": F.xxhash64("b", "depth")}
    hashed = with_running(placed, "conv_id", own, xor=True)
    before = [F.col(n).bitwiseXOR(h).alias(f"{n}_before") for n, h in own.items()]
    return hashed.select("conv_id", "depth", F.col("depth_all").alias("length"), "words", "p", "q", *before).checkpoint()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, share: float = SHARE, band: int = BAND) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn``, nulls first, then role and text. ``conversations`` may name more
    ``conv_id``, which have no turns. Null roles and texts count as empty, rows
    without ``conv_id`` are left out, repeated rows are turns of their own,
    other columns are ignored, and an empty table has no trie.

    Columns: ``conv_id``, the smallest one that starts so, ``depth``,
    ``parent_conv_id``; ``n_convs`` that start so; ``n_children``;
    ``n_leaves`` in the subtree; ``saved_tokens``, the words that needn't be
    processed again if each turn of the subtree is processed once; and
    ``ends_sha256``, the digest of the comma-joined ids of conversations that
    have no further turn.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    paths = _paths(turns)
    ids = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast(ids.schema[0].dataType)).where("conv_id is not null")).distinct()
    nothing = F.lit(0).cast("long")
    zero = lambda *names: [nothing.alias(n) for n in names]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*zero("depth", "p", "q"), "conv_id", "n_convs", *zero("words"), F.lit(None).cast("long").alias("p_before"), F.lit(None).cast("long").alias("q_before"), F.lit(True).alias("above"))
    limit = paths.count() * share
    # turns below a node, copies included, bound what its shard can hold
    distinct = paths.groupBy("depth", "p", "q").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ("words", "p_before", "q_before")), (F.sum(F.col("length") - F.col("depth") + 1) > limit).alias("above")
    )
    nodes = root.unionByName(distinct).checkpoint()

    up = [(F.col("depth") - 1).alias("depth"), F.col("p_before").alias("p"), F.col("q_before").alias("q")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    above = nodes.join(children, ["depth", "p", "q"], "left").withColumn("n_children", F.coalesce("n_children", nothing))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p").alias("p_before"), F.col("q").alias("q_before"), F.col("conv_id").alias("parent_conv_id"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    tree = above.join(parents, ["depth", "p_before", "q_before"], "left").select(
        "conv_id", "depth", "p", "q", "parent_conv_id", "n_convs", "n_children", (F.col("n_children") == 0).cast("long").alias("leaves"), saved.alias("saved"), "above"
    ).checkpoint()

    # the shard of a node is the topmost opening of its conversation that isn't above the shards
    inside = paths.join(nodes.where("above").select("depth", "p", "q"), ["depth", "p", "q"], "left_anti")
    tops = inside.groupBy("conv_id").agg(F.min(F.struct("depth", "p", "q")).alias("top"))
    sharded = tree.where("not above").join(tops, "conv_id")
    is_top = F.struct("depth", "p", "q") == F.col("top")
    here = lambda c: F.when(~F.col("is_top"), c)
    shards = sharded.select(*tree.columns, "top", is_top.alias("is_top")).repartition("top").select(
        *tree.columns, "is_top", F.col("depth").alias("level"), here(F.col("depth") - 1).alias("to_level"), here(F.col("parent_conv_id")).alias("to_conv")
    )
    low = _summed(shards).select(*tree.columns, "is_top").checkpoint()

    high = _plus_received(tree.where("above"), low.where("is_top")).withColumn("band", F.floor(F.col("depth") / band)).checkpoint()
    bands = high.groupBy("conv_id", "band").agg(F.min("depth").alias("depth"), F.min_by("parent_conv_id", "depth").alias("parent_conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    over = bands.select(F.col("conv_id").alias("to_conv"), F.col("band").alias("to_band"), F.col("depth").alias("to_level"))
    linked = bands.withColumn("to_band", F.floor((F.col("depth") - 1) / band)).withColumn("to_conv", F.col("parent_conv_id")).join(over, ["to_conv", "to_band"], "left")
    across = _summed(linked.select("conv_id", "depth", "parent_conv_id", "leaves", "saved", F.col("depth").alias("level"), "to_level", "to_conv").repartition(1))
    downward = Window.partitionBy("conv_id", "band").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = _plus_received(high, across.where("depth > 0"))
    summed = high.withColumns({c: F.sum(c).over(downward) for c in ("leaves", "saved")}).select(*tree.columns)

    ends = paths.where("depth = length").select("depth", "p", "q", "conv_id")
    turnless = ids.join(paths.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(*zero("depth", "p", "q"), "conv_id")
    digests = _end_digests(ends.unionByName(turnless) if conversations is not None else ends)
    empty = F.sha2(F.lit(""), 256)
    return low.select(*tree.columns).unionByName(summed).join(digests, ["depth", "p", "q"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", empty).alias("ends_sha256")
    )
