"""Exact top-k text search by BM25 over a sharded inverted index.

Every shard indexes its documents with the collection's statistics, so scores
agree between shards and the best of each shard merge into the exact result.
Within a shard, documents are kept in blocks, and each term knows its greatest
impact in each block. Blocks are scored in the order of their upper bounds,
until no bound reaches the k-th score found. A shard is indexed in parts, so
that a task needs little memory beside the finished index; each part starts
from the k-th score of the parts before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import ensure_checkpoint_dir, ship_code

K1, B = 1.2, 0.75
#: Bytes of text in a shard, and documents in a block of the index.
SHARD_BYTES, BLOCK = 48 << 20, 32
#: Blocks that are scored first, to find a threshold for the others; each further batch is four times as large and raises it.
FIRST_BLOCKS = 24
#: Words of documents, each counted once per document, in a part of a shard's index.
PART = 1 << 20


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a text's distinct lower-case words, in order, and how often each occurs."""
    words = (text or "").lower().encode().split()
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, words), "<u8", len(words)).view("<i8"), return_counts=True)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class ShardIndex:
    """An inverted index with block maxima over some documents."""

    def __init__(self, keys: list[int], found: list[tuple[np.ndarray, np.ndarray]], mean_length: float):
        self.keys = np.array(keys, np.int64)
        sizes = [len(t) for t, _ in found]
        term = np.concatenate([t for t, _ in found])
        often = np.concatenate([n for _, n in found]).astype(np.float32)
        lengths = np.array([n.sum() for _, n in found], np.float32)
        doc = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
        order = np.argsort(term, kind="stable")
        term, self.doc, often = term[order], doc[order], often[order]
        self.impact = (often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[self.doc] / mean_length))).astype(np.float32)
        block = self.doc // BLOCK
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        self.start = np.flatnonzero(new).astype(np.int32)
        self.size = np.diff(self.start, append=np.int32(len(term)))
        self.block = block[self.start]
        self.most = np.maximum.reduceat(self.impact, self.start) if len(term) else self.impact
        self.term, self.first = np.unique(term[self.start], return_index=True)
        self.blocks = np.diff(self.first, append=len(self.start))

    def top(self, query: np.ndarray, weight: np.ndarray, k: int, leave_out: int | None = None, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the k best documents that share a term and score ``least`` or more, best first, ties by key."""
        at = np.searchsorted(self.term, query)
        at[at == len(self.term)] = 0
        known = self.term[at] == query if len(self.term) else np.zeros(len(query), bool)
        at, weight = at[known], weight[known]
        parts = _ranges(self.first[at], self.blocks[at])
        weights = np.repeat(weight, self.blocks[at])
        blocks = self.block[parts]
        bound = np.bincount(blocks, self.most[parts] * weights, len(self.keys) // BLOCK + 1) * (1 + 1e-6)
        order = np.argsort(-bound)
        scores = np.zeros(len(self.keys))
        start, many = 0, FIRST_BLOCKS
        while start < len(order) and bound[order[start]] >= max(least, 1e-12):
            some = order[start : start + many]
            start, many = start + many, many * 4
            wanted = np.zeros(len(bound), bool)
            wanted[some] = bound[some] >= max(least, 1e-12)
            own = wanted[blocks]
            starts, sizes = self.start[parts[own]], self.size[parts[own]]
            posts = _ranges(starts, sizes)
            scores += np.bincount(self.doc[posts], self.impact[posts] * np.repeat(weights[own], sizes), len(scores))
            if leave_out is not None:
                scores[self.keys == leave_out] = 0
            if len(scores) > k:
                least = max(least, np.partition(scores, -k)[-k])
        best = np.flatnonzero((scores >= least) & (scores > 0))
        best = best[np.lexsort((self.keys[best], -scores[best]))][:k]
        return self.keys[best], scores[best]


def best_of_parts(parts: list[ShardIndex], query: np.ndarray, weight: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of the k best documents of all parts; see :meth:`ShardIndex.top`."""
    keys, scores = np.zeros(0, np.int64), np.zeros(0)
    for part in parts:
        found = part.top(query, weight, k, leave_out, scores[-1] if len(scores) == k else 0.0)
        keys, scores = np.concatenate([keys, found[0]]), np.concatenate([scores, found[1]])
        best = np.lexsort((keys, -scores))[:k]
        keys, scores = keys[best], scores[best]
    return keys, scores


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial document counts of terms, each with the key of one document that holds it."""

    def counted(found: list[np.ndarray], keys: list[int]) -> pa.RecordBatch:
        term, first, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (term, n, np.repeat(keys, [len(f) for f in found])[first])], ["term", "n", "holder"])

    found, keys, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            found.append(terms(text.as_py())[0])
            keys.append(key.as_py())
            held += len(found[-1])
            if held > 4_000_000:
                yield counted(found, keys)
                found, keys, held = [], [], 0
    if held:
        yield counted(found, keys)


def _terms_of(texts: pa.Array) -> pa.Array:
    return pa.array([terms(t.as_py())[0] for t in texts], pa.list_(pa.int64()))


def _search(k: int, mean_length: float):
    """Over rows sorted by shard, documents first: index the documents, then answer each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, found, held, parts = None, [], [], 0, []
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for own, key, query, text, asked, weight in zip(*(batch[c] for c in ("shard", "key", "is_query", "text", "terms", "weights"))):
                if own.as_py() != shard:
                    shard, keys, found, held, parts = own.as_py(), [], [], 0, []
                if not query.as_py():
                    keys.append(key.as_py())
                    found.append(terms(text.as_py()))
                    held += len(found[-1][0])
                if keys and (query.as_py() or held >= PART):
                    parts.append(ShardIndex(keys, found, mean_length))
                    keys, found, held = [], [], 0
                if query.as_py() and parts:
                    best, scores = best_of_parts(parts, asked.values.to_numpy(), weight.values.to_numpy(), k, key.as_py())
                    out[0].append(np.full(len(best), key.as_py()))
                    out[1].append(best)
                    out[2].append(scores)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["query_id", "key", "score"])

    return run


def similar_texts(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query text best: ``(query_id, rank, key, score)``.

    All distinct words of a query count, and all documents are searched but
    the one with the query's own key. Words are lower-case runs without ASCII
    white space, compared by a 64-bit hash. Equal scores rank by key. Queries
    without words, or whose words no other document has, get no rows; so do
    null texts. Keys must be integers; rows with a null key are left out. Other
    columns are ignored. The work is that of all queries against all documents,
    less what the block bounds rule out.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    slim = lambda rows: rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    own, asked = slim(docs), slim(queries)
    counts = own.mapInArrow(_document_counts, "term long, n long, holder long").groupBy("term").agg(F.sum("n").alias("n"), F.min("holder").alias("holder"))
    total = lambda sizes: F.coalesce(F.sum(sizes), F.lit(0))
    size = own.agg(F.count("*").alias("documents"), total(F.octet_length("text")).alias("bytes"), total(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("words")).first()
    mean_length = max(size["words"] / max(size["documents"], 1), 1e-9)
    shards = size["bytes"] // SHARD_BYTES + 1
    weight = F.log(1 + (size["documents"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    each = asked.select("key", F.explode(F.arrow_udf(_terms_of, "array<long>")("text")).alias("term"))
    shared = each.join(counts, "term").where("n > 1 or holder != key")  # a query's own document is no match
    weighted = shared.groupBy("key").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    nothing = lambda kind: F.lit(None).cast(kind)
    rows = own.select(
        F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), "key", F.lit(False).alias("is_query"), "text",
        nothing("array<long>").alias("terms"), nothing("array<double>").alias("weights"),
    )
    asked_rows = weighted.select(
        everywhere.alias("shard"), "key", F.lit(True).alias("is_query"), nothing("string").alias("text"),
        F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
    )
    dealt = rows.unionByName(asked_rows).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "is_query")
    found = dealt.mapInArrow(_search(k, mean_length), "query_id long, key long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
