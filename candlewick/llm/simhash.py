"""Near-duplicate documents by SimHash fingerprints, linked through ball hashing.

A document's fingerprint has one bit per bit position of its shingle hashes:
set where more than half of them have that bit set. Documents whose
fingerprints differ in few bits are near copies.

Fingerprints are linked by meeting in the middle: each one emits every variant
within half of the allowed distance, and two fingerprints that are close
enough meet at a common variant. An odd distance leaves one bit over, so the
bits are cut into bands and one band is masked at a time: of the differing
bits, at least one lies in some band, and the rest is an even distance. Work is
done on distinct fingerprints, so exact copies cost one row however many
there are.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.session import ensure_checkpoint_dir, run_folder, ship_code

HASH_SEED = 42
BITS = 64
#: Bands of bits that are masked in turn when the allowed distance is odd.
BANDS = 3
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text over word shingles, repeats included.

    A-Z count as a-z and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as a signed long; a null text counts as empty."""
    ship_code(docs.sparkSession)

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.large_binary())
        return pa.array(np.array([fingerprint(v.as_py() or b"", shingle) for v in values], np.uint64).view(np.int64))

    return docs.withColumn(to, prints(F.col(text)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(distance: int) -> tuple[list[int], list[int]]:
    """Bit masks to keep and bits to flip, which together give each variant of a fingerprint."""
    kept = [(1 << BITS) - 1]
    if distance % 2:
        cuts = [BITS * i // BANDS for i in range(BANDS + 1)]
        kept = [kept[0] ^ ((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]
    keep, flip = [], []
    for mask in kept:
        ball = {0}
        for _ in range(distance // 2):
            ball |= {v ^ (1 << i) for v in ball for i in range(BITS) if mask >> i & 1}
        keep += [_signed(mask)] * len(ball)
        flip += map(_signed, sorted(ball))
    return keep, flip


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` with a < b of the distinct fingerprints in the only column that differ in 1 to ``distance`` bits.

    Variants outnumber the fingerprints by far, so their join is always a
    sort-merge join: by the size of the fingerprints alone, Spark would
    broadcast all variants through the driver.
    """
    own = F.col(f"`{prints.columns[0]}`")
    keep, flip = _variants(distance)
    ways = F.explode(F.arrays_zip(F.lit(keep).alias("keep"), F.lit(flip).alias("flip")))
    # fingerprints are few bytes, but each becomes over a hundred rows, so the number of tasks is fixed
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        prints.where(own.isNotNull())
        .repartition(tasks, own)
        .select(own.alias("print"), ways.alias("way"))
        .select("print", F.col("print").bitwiseAND(F.col("way.keep")).bitwiseXOR(F.col("way.flip")).alias("variant"))
    )
    a, b = met.alias("a"), met.alias("b")
    near = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= distance
    pairs = a.join(b.hint("merge"), (F.col("a.variant") == F.col("b.variant")) & (F.col("a.print") < F.col("b.print")) & near)
    return pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct()


def _with_component(classes: DataFrame, distance: int) -> DataFrame:
    """Add to distinct fingerprints the smallest fingerprint that links reach, as ``component``."""
    linked = connected_components(close_pairs(classes.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    return classes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row ``(key, fingerprint, component_id)`` per document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest key that links reach, the
    document's own included. Texts that are null, empty or without words share
    fingerprint 0 and link like any other. Repeated keys keep their rows, rows
    with a null key get their component from the others in it, and an empty
    table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    printed = with_fingerprints(slim, "text", shingle).select("key", "fingerprint").checkpoint()
    classes = printed.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    own = _with_component(classes, distance)
    least = own.groupBy("component").agg(F.min("first_key").alias("component_id"))
    found = own.join(least, "component").select("fingerprint", "component_id")
    return printed.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def first_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near copies: one row of each component stays, with all its columns.

    It is the row with the smallest key, nulls last; of rows that share that
    key, any one. Rows are told apart by a number of their own, so they are
    first written to the shared folder, where the numbers can't change.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = f"{run_folder(docs.sparkSession, 'near-copies')}/rows"
    whole = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    printed = with_fingerprints(whole, "text", shingle).select("doc", "fingerprint", F.monotonically_increasing_id().alias("row"))
    printed.write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    own = F.col("doc")[key]
    classes = rows.groupBy("fingerprint").agg(F.min(F.struct(own.isNull().alias("last"), own.alias("key"), "row")).alias("first"))
    kept = _with_component(classes, distance).groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
