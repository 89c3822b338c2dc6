"""The package's jobs over a folder of tables, each returning one row for a document, query or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm import bpe, jaccard, langid, lines, mixing, neighbours, passages, phrases, suffixes, topk
from gearwatch.sources.tables import table_path

#: A context length that texts are checked against.
CONTEXT_TOKENS = 1024


def token_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes that they decode to."""
    ranks = token_file("byte_bpe_50k.tiktoken")
    tokens = bpe.decode(bpe.encode(documents(spark, tables), ranks), ranks)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, whether it exceeds the context length, and how many characters fit."""
    counts = bpe.count_tokens(documents(spark, tables), token_file("byte_bpe_50k.json"), CONTEXT_TOKENS)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fits_chars")


def similar_vectors_exact(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products, in steps of 1/256 of each component, for every fiftieth vector."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return topk.top_k(vectors.where(finite).withColumn("embedding", steps), F.col("id") % 50 == 0)


def similar_vectors_learned(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors found by cosine for every fiftieth vector."""
    return neighbours.nearest(spark.read.parquet(table_path(tables, "embeddings")), F.col("id") % 50 == 0)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = documents(spark, tables).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = langid.fit(docs.where(~F.col("held_out")))
    return langid.predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a training mix takes from each document, with sources weighing 1, 2 and 3 in turn."""
    return mixing.mix(documents(spark, tables), lambda number: number % 3 + 1).select("doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.similar_documents(documents(spark, tables))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share a passage or a whole short text with others, and the spans to remove from them."""
    return passages.repeated_passages(documents(spark, tables))


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without the 100-byte strings that the corpus already held."""
    found = suffixes.without_repeats(documents(spark, tables))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def frequent_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two to four words."""
    return phrases.collocations(documents(spark, tables))


def without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without the lines that an earlier one holds."""
    found = lines.without_repeated_lines(documents(spark, tables))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
