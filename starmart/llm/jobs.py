"""Every language-model data job as a function of ``(spark, source_dir)``.

``source_dir`` holds the tables ``documents``, ``labels``, ``pages`` and
``embeddings`` as ``<name>.parquet``.  Tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    fingerprints,
    html_text,
    jaccard_join,
    mixture_packing,
    packing,
    pieces,
    span_dedup,
    token_counts,
    toxicity,
    vector_dedup,
)
from starmart.llm import license_scan as license_scanner
from starmart.llm.shipping import send_code

TOXIC_SCORE = 0.7


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    send_code(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """MinHash fingerprints of all documents and of an edited form of each."""
    return fingerprints.compare_with_edits(_table(spark, source_dir, "documents"), "doc_id", "text")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed 2048 tokens."""
    return token_counts.count_tokens(
        _table(spark, source_dir, "documents"), "doc_id", "text", tokenizer_file("word_bpe_49k.json"), limit=2048
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(
        _table(spark, source_dir, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end_id=2
    )


def mixed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens that each hold all sources in proportion."""
    return mixture_packing.pack_mixture(
        _table(spark, source_dir, "documents"), "doc_id", "text", "source", tokenizer_file("word_bpe_49k.json"), end_id=1
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones.

    Documents whose ``crc32(doc_id) % 3`` is 1 are held out: their labels are never read.
    """
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, source_dir, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(documents, "doc_id", "text", labels)
    return toxicity.score(documents, "text", model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return license_scanner.scan_licenses(_table(spark, source_dir, "documents"), "doc_id", "text")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return html_text.extract_main_text(_table(spark, source_dir, "pages"), "page_id", "url", "html")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and the texts decoded from them."""
    return pieces.encode_and_decode(
        _table(spark, source_dir, "documents"), "doc_id", "text", tokenizer_file("piece_bpe_32k.model")
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return span_dedup.remove_repeated_passages(documents, "doc_id", "text")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return vector_dedup.link_near_vectors(_table(spark, source_dir, "embeddings"), "vec_id", "embedding", 0.95)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents linked by a likeness of at least 85% on runs of four words."""
    return jaccard_join.link_similar_texts(
        _table(spark, source_dir, "documents"), "doc_id", "text", jaccard_join.Likeness(shingle=4, percent=85)
    )
