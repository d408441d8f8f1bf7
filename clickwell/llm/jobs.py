"""The corpus jobs over a folder of tables: ``documents``, ``benchmark``, ``labels`` and ``embeddings``.

Each function takes (spark, tables_dir) and returns one row per document or
query with its measures, and digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.byte_pairs import encode_and_decode
from clickwell.llm.decontamination import find_contamination
from clickwell.llm.near_duplicates import near_duplicates
from clickwell.llm.personal_data import PATTERN_KINDS, find_personal_data
from clickwell.llm.quality import classify_quality, compare_with_target, trusted_documents
from clickwell.llm.repeated_bytes import remove_repeated_strings
from clickwell.llm.repeated_words import remove_repeated_passages
from clickwell.llm.secrets import KINDS, find_secrets
from clickwell.llm.toxicity import held_out, score_toxicity, train_on
from clickwell.llm.vector_search import quantized, top_products

#: Vocabulary file in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that the corpus had earlier."""
    return remove_repeated_strings(table(spark, tables_dir, "documents"), keep_bytes=False).drop("kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    return remove_repeated_passages(table(spark, tables_dir, "documents"), keep_text=False).drop("kept_text")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of each document: at least 80% of the four-word shingles in common."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=4, percent=80)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its token ids and of the text decoded from them."""
    tokens = encode_and_decode(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether its language's threshold keeps it."""
    return classify_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for each twentieth embedding."""
    vectors = quantized(table(spark, tables_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the spans of each of ``kinds``, a digest of these, and all spans, as kind:start:end in a list."""

    def listed(part):
        return F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    return _span_columns(find_secrets(table(spark, tables_dir, "documents")), KINDS[:3])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return _span_columns(find_personal_data(table(spark, tables_dir, "documents")), PATTERN_KINDS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned outside a held-out fifth of the labels."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = score_toxicity(docs, train_on(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy difference of each document between models of good text and of all text."""
    docs = table(spark, tables_dir, "documents")
    return compare_with_target(docs, trusted_documents(docs, table(spark, tables_dir, "labels")))
