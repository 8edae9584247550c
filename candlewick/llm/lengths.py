"""How many tokens a collection holds, in full and under every context limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tokens import text_encoder
from candlewick.session import ensure_checkpoint_dir, ship_code

#: Lengths are summed in ranges of this many, then over the ranges, so no task sees them all.
RANGE = 256


def with_token_count(docs: DataFrame, text: str = "text", to: str = "n_tokens", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the number of tokens of each whole text; null and empty texts have none."""
    ship_code(docs.sparkSession)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        ids = text_encoder(tokenizer_dir).ids
        return pa.array([len(ids(t.as_py() or "")) // 4 for t in texts], pa.int64())

    return docs.withColumn(to, count(F.col(text)))


def length_histogram(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``(n_tokens, documents)``: how many documents encode to each length.

    The counts are computed and checkpointed at once, so that no later step encodes the texts again.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = with_token_count(docs.select(F.col(text).alias("text")), "text", "n_tokens", tokenizer_dir)
    return counted.groupBy("n_tokens").agg(F.count("*").alias("documents")).checkpoint()


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each length in the histogram would keep.

    Per ``n_tokens``, exactly: ``documents`` of that length, ``longer``
    documents and the tokens in them (``longer_tokens``), the ``quantile`` of
    the length (share of documents up to it), ``kept_tokens`` if every document
    were cut to that length, and the ``total_tokens`` without a limit. An empty
    histogram gives no rows. Limits between two lengths follow from the next
    smaller row, see ``kept_at``.
    """
    part = F.floor(F.col("n_tokens") / RANGE).alias("part")
    own = histogram.select("n_tokens", "documents", part, (F.col("n_tokens") * F.col("documents")).alias("tokens"))
    above = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = (
        own.groupBy("part")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "part",
            F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
            F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
            F.sum("d").over(everything).alias("total_documents"),
            F.sum("t").over(everything).alias("total_tokens"),
        )
    )
    after = Window.partitionBy("part").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = lambda c: F.coalesce(F.sum(c).over(after), F.lit(0)) + F.col(f"{c}_above")
    return own.join(parts, "part").select(
        "n_tokens",
        "documents",
        suffix("documents").alias("longer"),
        suffix("tokens").alias("longer_tokens"),
        (1 - suffix("documents") / F.col("total_documents")).alias("quantile"),
        (F.col("total_tokens") - suffix("tokens") + F.col("n_tokens") * suffix("documents")).alias("kept_tokens"),
        "total_tokens",
    )


def kept_at(limits: DataFrame, limit: int) -> DataFrame:
    """One row with the tokens left if every document were cut to ``limit`` tokens; 0 for an empty table."""
    below = F.max_by(F.struct("kept_tokens", "longer", "n_tokens"), "n_tokens").alias("b")
    documents = F.sum("documents").alias("all")
    return (
        limits.agg(F.max_by(F.struct("kept_tokens", "longer", "n_tokens"), F.when(F.col("n_tokens") <= limit, F.col("n_tokens"))).alias("b"), documents)
        .select(F.coalesce(F.col("b.kept_tokens") + (limit - F.col("b.n_tokens")) * F.col("b.longer"), limit * F.col("all"), F.lit(0)).alias("kept_tokens"))
    )
