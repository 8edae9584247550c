"""From raw documents to packed training sequences.

Toxic documents go first, then those in no recognisable language; of near
copies one stays; what is left is tokenised and packed. ``STAGES`` can run one
by one, each over all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import languages, packing, simhash, toxicity
from candlewick.session import run_folder

#: Below this mean probability no language stands out.
LEAST_LANGUAGE_SCORE = 0.35


def _unused(docs: DataFrame) -> str:
    """A column name longer than all that ``docs`` has, so it clashes with none."""
    return "_" * (max(map(len, docs.columns)) + 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a machine trained on the labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = _unused(docs)
    return toxicity.with_toxicity(docs, model, to=score).where(F.col(score) < 0.5).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters in a language that the network recognises; all with letters if none has a language to learn from."""
    model = languages.fit(docs)
    found = _unused(docs)
    named = languages.with_language(docs, model, to=found)
    known = F.col(found)["score"] >= LEAST_LANGUAGE_SCORE if model else F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return named.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints over three words are within 3 bits."""
    return simhash.first_of_each(docs, shingle=3, distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document with its ids."""
    return packing.pack(docs, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
