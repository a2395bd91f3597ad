"""Prepares a corpus for training, in stages that are each written and read again.

Low-quality documents, near duplicates and documents with benchmark passages
go; secrets are struck out; what is left is encoded into pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.contamination import mark_contamination
from logweave.llm.piece_segmentation import encode_pieces
from logweave.llm.quality_ledger import POLICIES, add_ledger, passes
from logweave.llm.queries import piece_model
from logweave.llm.secret_scan import find_secrets, labelled_strings, learn_formats, redacted
from logweave.llm.simhash_groups import near_duplicate_groups
from logweave.session import fresh_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy."""
    return add_ledger(docs).where(passes(POLICIES["standard"])).drop("ledger")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once; rows without an id all stay.

    Rows that share an id but not their text are different documents, and stay if the id does.
    """
    groups = near_duplicate_groups(spark, docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(
        docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that repeat no benchmark passage."""
    marked = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(F.size("overlaps") == 0).drop("overlaps")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strike out secrets; every document stays, ``n_chars`` counts its new text."""
    found = find_secrets(docs, learn_formats(labelled_strings(docs)))
    struck = found.withColumn("text", redacted("text", "secrets")).drop("secrets")
    return struck.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of every text: the best segmentation and the two next best."""
    return encode_pieces(docs, piece_model()).select("doc_id", "lang", "source", "code.*")


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
