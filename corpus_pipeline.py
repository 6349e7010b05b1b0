"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as ``(spark, docs, source_dir)``, and
its result is stored as Parquet before the next one starts.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import jaccard_join, packing, span_dedup, toxicity
from starmart.llm.jobs import TOXIC_SCORE, tokenizer_file
from starmart.llm.shipping import send_code
from starmart.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the score is learned from ``labels``."""
    send_code(spark)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, "doc_id", "text", labels)
    scored = toxicity.score(docs, "text", model, "_toxicity")
    return scored.filter(F.col("_toxicity") < TOXIC_SCORE).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies (five words, 80%)."""
    send_code(spark)
    groups = jaccard_join.link_similar_texts(docs, "doc_id", "text", jaccard_join.Likeness(shingle=5, percent=80))
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing else in them go."""
    send_code(spark)
    cut = span_dedup.remove_repeated_passages(docs, "doc_id", "text")
    cut = cut.filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 1024 tokens."""
    send_code(spark)
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
