"""Prepare the documents table for language-model training, stage by stage.

Each stage takes (spark, documents, tables folder) and returns a DataFrame.  All but the last return the columns of
``documents``; each result is stored, and the next stage reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm import bpe, jaccard, langid, mixing, suffixes
from gearwatch.llm.queries import documents, token_file
from gearwatch.llm.tables import stored

#: A language must be more probable than all others together.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter, and those whose text is in no learned language."""
    found = langid.predict(docs, langid.fit(docs))
    return found.where((F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") > LEAST_SCORE)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares at least 80 % of its five-word shingles.

    Rows that repeat an id become one."""
    copies = jaccard.similar_documents(docs, words=5, percent=80).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "leftanti").dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the 100-byte strings that earlier documents hold; documents of nothing else are dropped."""
    cut = suffixes.without_repeats(docs, whole_characters=True).where("octet_length(kept) > 0 or n_bytes = 0")
    texts = cut.select("doc_id", F.decode("kept", "UTF-8").alias("text")).dropDuplicates(["doc_id"])
    return docs.drop("text", "n_chars").join(texts, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents as often as the mix asks for; sources weigh 1, 2 and 3 in turn."""
    taken = mixing.mix(docs, lambda number: number % 3 + 1).where("times > 0").dropDuplicates(["doc_id"])
    times = taken.select("doc_id", F.explode(F.sequence(F.lit(1), "times")).alias("_copy"))
    return docs.join(times, "doc_id").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers, and their number."""
    return bpe.encode(docs, token_file("byte_bpe_50k.tiktoken")).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", identify_language),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
