"""Packing documents into training sequences of a fixed length, in order."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tokens import END_OF_DOCUMENT, read_ranks, text_encoder, tokenizer_file, VOCABULARY
from candlewick.session import ship_code

#: Tokens that are packed together; memory and recovery cost follow from it, not from the partition's size.
BLOCK = 1 << 20
#: What a cut costs, in tokens of padding: none between documents, little after a sentence, more within one.
SENTENCE_CUT, INNER_CUT = 8, 24
#: Sentences longer than this may be cut within, at steps of so many tokens.
STEP = 16


@cache
def _ends_sentence(folder: str | None) -> np.ndarray:
    """Per token id, whether a sentence or line ends with it."""
    ranks = read_ranks(tokenizer_file(VOCABULARY, folder))
    ends = np.zeros(max(ranks.values()) + 2, bool)
    ends[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
    ends[END_OF_DOCUMENT] = False
    return ends


def cut_points(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, in order, and what a cut there costs."""
    cost = np.full(len(ids) + 1, -1)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[document_ends] = 0
    cost[0] = 0
    fixed = np.flatnonzero(cost >= 0)
    gaps = np.diff(np.append(fixed, len(ids)))
    for start, gap in zip(fixed[gaps > STEP], gaps[gaps > STEP]):
        cost[start + STEP : start + gap : STEP] = INNER_CUT
    cost[len(ids)] = 0
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def best_cuts(at: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """The ends of sequences up to ``length`` that minimise padding plus the cost of the cuts.

    ``at`` starts with 0 and its gaps are at most ``length``. The queue holds
    the earlier cuts that can still start the sequence ending here, cheapest
    first, so each cut point enters and leaves it once.
    """
    at, cost = at.tolist(), cost.tolist()
    total, before = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - length:
            queue.popleft()
        before[j] = queue[0]
        total[j] = total[queue[0]] + length + cost[j]
        while queue and total[queue[-1]] >= total[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j > 0:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


class _Block:
    """Documents, or the rest of one, that wait to be packed."""

    def __init__(self, length: int, folder: str | None, first_sequence: int):
        self.length, self.folder, self.sequence = length, folder, first_sequence
        self.parts: list[tuple[object, int, int, np.ndarray]] = []  # key, ids before, ids of the document, ids
        self.waiting = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.parts.append((key, 0, len(ids), ids))
        self.waiting += len(ids)

    def pack(self, last: bool) -> dict[str, list]:
        """The pieces of all full sequences; the last one waits for more documents unless there are none."""
        out: dict[str, list] = {k: [] for k in ("key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        if not self.parts:
            return out
        ids = np.concatenate([p[3] for p in self.parts])
        ends = np.cumsum([len(p[3]) for p in self.parts])
        cuts = best_cuts(*cut_points(ids, ends, _ends_sentence(self.folder)), self.length)
        begin = cuts[-2] if len(cuts) > 1 else 0
        done = len(ids) if last else begin
        k = at = 0
        for cut in cuts if last else cuts[:-1]:
            offset = 0
            while at < cut:
                key, before, whole, own = self.parts[k]
                first = int(ends[k]) - len(own)
                to = min(cut, int(ends[k]))
                row = (key, before + at - first, to - at, ids[at:to].tobytes(), whole, self.sequence, offset)
                for column, value in zip(out.values(), row):
                    column.append(value)
                offset += to - at
                at = to
                k += at == ends[k]
            self.sequence += 1
        rest = []
        if done < len(ids):
            key, before, whole, own = self.parts[k]
            skip = done - (int(ends[k]) - len(own))
            rest = [(key, before + skip, whole, own[skip:].copy()), *self.parts[k + 1 :]]
        self.parts, self.waiting = rest, len(ids) - done
        return out


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, one row per piece of a document.

    A document is its text's ids and an end mark; a null or empty text is the
    mark alone. Documents keep the order of the table's partitions. Sequences
    end where padding and cuts cost least together: between documents, after
    sentences, or within a long sentence. Every id is in exactly one piece.
    Columns: the key, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of
    the document), ``sequence_id`` and ``offset`` in the sequence. An empty
    table gives no rows; other columns are ignored; rows with a null or
    repeated key are packed like any other. Each partition ends with one
    sequence that may be short, so partitions should hold some megabytes.
    """
    ship_code(docs.sparkSession)
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    key_type = slim.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_dir).ids
        mark = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        block = kind = None
        for batch in batches:
            kind = kind or pa.schema([("key", batch.schema.field("key").type), *((n, pa.int64()) for n in ("start", "length")), ("ids", pa.binary()), *((n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset"))])
            block = block or _Block(length, tokenizer_dir, batch["part"][0].as_py() << 33)
            for own, value in zip(batch["key"], batch["text"]):
                block.add(own.as_py(), np.frombuffer(encode(value.as_py() or "") + mark, "<u4"))
                if block.waiting >= BLOCK:
                    yield pa.RecordBatch.from_pydict(block.pack(last=False), kind)
        if block:
            yield pa.RecordBatch.from_pydict(block.pack(last=True), kind)

    return slim.mapInArrow(run, schema).withColumnRenamed("key", key)
