"""Prepare documents for training: drop toxic, repeated and contaminated ones, redact secrets, encode the rest.

Each stage takes the session, the documents that the stage before kept, and
the folder of tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.byte_pairs import encode_and_decode
from clickwell.llm.decontamination import find_contamination
from clickwell.llm.jobs import VOCABULARY, table
from clickwell.llm.near_duplicates import near_duplicates
from clickwell.llm.secrets import redact_secrets
from clickwell.llm.toxicity import score_toxicity, train_on


#: Columns that stages add and drop again, apart from any that documents may have.
KEY, SCORE = "corpus_row_key", "corpus_toxicity_score"


def _folder(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder."""
    return f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4()}"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``KEY``, as ids can be null or repeated; written, so that each read has the same keys."""
    path = _folder(spark, "numbered")
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_key(rows: DataFrame) -> DataFrame:
    """Texts of numbered rows, with their key for an id."""
    return rows.select(F.col(KEY).alias("doc_id"), "text")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Numbered rows whose key is among ``kept``, without the key."""
    return rows.join(kept.select(KEY), KEY, "left_semi").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    network = train_on(docs, table(spark, tables_dir, "labels"))
    return score_toxicity(docs, network, SCORE).where(F.col(SCORE) < 0.5).drop(SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group that shares at least 80% of its five-word shingles: that with the smallest id, null first."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(_by_key(rows)).select(F.col("doc_id").alias(KEY), "component_id")
    first = groups.join(rows.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(F.min(F.struct("doc_id", KEY)).alias("first"))
    return _only(rows, first.select(f"first.{KEY}"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows without passages of the benchmark."""
    rows = _numbered(spark, docs)
    clean = find_contamination(_by_key(rows), table(spark, tables_dir, "benchmark")).where("n_hit = 0")
    return _only(rows, clean.select(F.col("doc_id").alias(KEY)))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind and ``n_chars`` counted anew."""
    out = redact_secrets(docs)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in out.columns else out


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result below the shared checkpoint folder."""
    folder = _folder(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
