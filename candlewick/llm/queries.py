"""Whole-table jobs ``(spark, data_dir) -> DataFrame`` over the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import bpe, embeddings, languages, lengths, licences, mixing, packing, periodic, search, sharding, simhash, toxicity


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint over three words and the component of fingerprints within 3 bits."""
    found = simhash.near_duplicates(_documents(spark, data_dir), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each length that documents have in tokens: how many are longer, and what a limit of that length keeps."""
    return lengths.context_limits(lengths.length_histogram(_documents(spark, data_dir)))


def licences_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that state or quote a licence, with its identifiers."""
    return licences.licence_scan(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(_documents(spark, data_dir), length=1024)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of near equal bytes, equal texts next to each other."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = sharding.assign_shards(sized, ["text_hash", "doc_id"], "size", 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    encoded = bpe.with_decoded(bpe.with_token_ids(_documents(spark, data_dir).select("doc_id", "text")))
    listed = F.array_join("ids", ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more: links per vector, component and whether it stays."""
    return embeddings.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.98)


def _held_out() -> Column:
    """A fifth of the documents, by key, that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents that aren't held out."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs.where(~_held_out()), labels), to="score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from documents that aren't held out."""
    docs = _documents(spark, data_dir)
    named = languages.with_language(docs, languages.fit(docs.where(~_held_out())))
    return named.select("doc_id", _held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in the whole table for every document whose id is divisible by 20."""
    docs = _documents(spark, data_dir)
    return search.similar_texts(docs, docs.where(F.col("doc_id") % 20 == 0), k=10)


def _word_count(text: str) -> Column:
    """How many words, ended by ASCII white space, a text has; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from every document, with sources weighing 5, 2 and 1 in turn."""
    docs = _documents(spark, data_dir)
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    sources = docs.select("source").distinct().select("source", F.row_number().over(by_name).alias("source_id"))
    weighed = sources.withColumn("weight", F.element_at(F.lit([5, 2, 1]), (F.col("source_id") - 1) % 3 + 1))
    mixed = mixing.mix(docs.select("doc_id", "source", _word_count("text").alias("size")), weighed, share=1.5, most=2.0)
    taken = mixed.pieces.groupBy("record").agg(F.sum("length").alias("taken"))
    return mixed.records.join(taken, "record", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every text: how many, the one that goes round most often, and digests of all runs and of the text without repeats.

    ``docs`` has ``doc_id`` and ``text``.
    """
    found = periodic.with_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    # exact comparison of length / period; runs come by start, then period, so the first one wins ties
    longer = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), longer)
    line = lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
