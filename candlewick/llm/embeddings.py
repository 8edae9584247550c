"""Near-duplicate vectors by sorted projection passes.

Each pass hashes vectors with its own random hyperplanes and sorts them by the
concatenated bits, so vectors that point the same way land near each other.
Every vector is compared with a bounded window of those that follow it. A near
pair that one pass keeps apart meets in another. Large and dense labels need more
passes than others, so they go on until a whole batch joins nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.session import ensure_checkpoint_dir, ship_code

#: Passes of a batch, bits of a key, and rows that each row is compared with.
PASSES, PLANES, WINDOW = 12, 60, 32
#: Members of a large component are counted in blocks of about this many.
BLOCK = 512


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sort_keys(batch: int):
    """Per vector, one 60-bit key for each pass of a batch."""

    def run(vectors: pa.Array) -> pa.Array:
        dims = np.diff(vectors.offsets.to_numpy())
        keys = np.zeros((len(vectors), PASSES), np.int64)
        for d in np.unique(dims):
            at = np.flatnonzero(dims == d)
            planes = np.random.default_rng([int(d), batch]).standard_normal((d, PASSES * PLANES))
            bits = (_matrix(vectors.take(pa.array(at))) @ planes > 0).reshape(len(at), PASSES, PLANES)
            keys[at] = bits @ (1 << np.arange(PLANES, dtype=np.int64)[::-1])
        return pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), PASSES).cast(pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<long>")("embedding")


def _window_links(threshold: float, window: int):
    """Links of each row with the next ``window`` rows of the same group, over a sorted partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            new_from = len(tail) if tail else 0
            table = pa.concat_tables([tail, table]) if tail else table
            ids, groups = table["id"].to_numpy(), table["group"].to_numpy()
            for g in np.unique(groups):
                at = np.flatnonzero(groups == g)
                rows = _matrix(table["embedding"].take(pa.array(at)))
                for step in range(1, min(window, len(at) - 1) + 1):
                    near = (np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= threshold) & (at[step:] >= new_from)
                    if near.any():
                        yield pa.RecordBatch.from_arrays([pa.array(ids[at[:-step][near]]), pa.array(ids[at[step:][near]])], ["a", "b"])
            tail = table.slice(max(0, len(table) - window)).combine_chunks()

    return run


def _count_links(threshold: float):
    """Per vector of block ``i``, how many vectors of block ``j`` it links with, copies included."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        rows = _matrix(table["embedding"])
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        near = (rows[left] @ rows[right].T >= threshold) | (ids[left][:, None] == ids[right])
        return pa.table({"id": ids[left], "n": near @ copies[right]})

    return run


def _pass_links(keyed: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that the passes of one batch find."""
    links = None
    for i in range(PASSES):
        ordered = keyed.select("group", F.col("keys")[i].alias("at"), "id", "embedding").repartitionByRange("group", "at").sortWithinPartitions("group", "at")
        found = ordered.select("id", "group", "embedding").mapInArrow(_window_links(threshold, WINDOW), "a long, b long")
        links = found if links is None else links.unionByName(found)
    return links


def _components(classes: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)`` of the linked vectors, after batches of passes until one joins no components."""
    members, batch = connected_components(_pass_links(classes, threshold)), 1
    while True:
        keyed = classes.withColumn("keys", _sort_keys(batch)).checkpoint()
        links = _pass_links(keyed, threshold)
        for side in ("a", "b"):
            known = members.select(F.col("node").alias(side), "component")
            links = links.join(known, side, "left").withColumn(side, F.coalesce("component", side)).drop("component")
        joined = links.where("a != b").select("a", "b").distinct().checkpoint()
        if joined.isEmpty():
            return members
        members, batch = connected_components(members.toDF("a", "b").unionByName(joined)), batch + 1


def near_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label", threshold: float = 0.98) -> DataFrame:
    """One row ``(key, n_links, component_id, kept)`` per vector.

    Vectors of one label link if their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the others that a vector links with,
    ``component_id`` is the smallest key that links reach, and ``kept`` marks
    the vector of that key. Passes find which vectors belong together; within
    a component every pair is then compared, so no window limits the count.
    Vectors without a label, null, empty or all zero ones, and those with null
    or non-finite numbers link with nothing; so do vectors of other lengths.
    Equal vectors are compared once and counted as often as they occur. Keys
    must be integers; an empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_code(vectors.sparkSession)
    own = vectors.select(F.col(key).cast("long").alias("key"), F.col(embedding).cast("array<double>").alias("embedding"), F.col(label).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    own = own.withColumn("usable", usable)
    group = F.xxhash64("label", F.size("embedding"))
    classes = (
        own.where("usable").groupBy("label", "embedding").agg(F.min("key").alias("id"), F.count("*").alias("copies"))
        .withColumn("group", group).withColumn("keys", _sort_keys(0)).checkpoint()
    )
    members = _components(classes, threshold).select(F.col("node").alias("id"), "component").join(classes.select("id", "copies", "embedding"), "id")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = dealt.select("component", "id", "copies", "embedding", F.col("block").alias("i"), others.alias("j"), F.lit(0).alias("side")).unionByName(
        dealt.select("component", "id", "copies", "embedding", others.alias("i"), F.col("block").alias("j"), F.lit(1).alias("side"))
    )
    counted = sides.groupBy("component", "i", "j").applyInArrow(_count_links(threshold), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    linked = members.select("id", "component").join(counted, "id")
    found = classes.select("label", "embedding", "id", "copies").join(linked, "id", "left").select(
        "label", "embedding", F.coalesce("component", "id").alias("component"), (F.coalesce("n", "copies") - 1).alias("n_links")
    )
    alone = own.where(~F.col("usable")).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    every = own.where("usable").join(found, ["label", "embedding"]).select("key", "n_links", "component").unionByName(alone)
    return every.select(F.col("key").alias(key), "n_links", F.col("component").alias("component_id"), F.coalesce(F.col("key") == F.col("component"), F.lit(False)).alias("kept"))
