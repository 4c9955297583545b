"""Pipeline that turns raw documents into packed training sequences.

Toxic documents are filtered out first, followed by exact and near duplicates. PII in the remaining
text is replaced with tags, and the text is tokenised and packed. Each stage's output is
materialized before the next stage reads it. A stage takes the Spark session, the previous stage's
output and the input table directory; all stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.corpus import read_table
from wardstar.llm.exact_dedup import drop_exact_duplicates
from wardstar.llm.jaccard_join import drop_near_duplicates
from wardstar.llm.jobs import (
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    get_tokenizer_path,
    toxicity_model,
)
from wardstar.llm.packing import pack_documents
from wardstar.llm.pii import redact_personal_data
from wardstar.llm.toxicity import drop_toxic
from wardstar.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `labels`, keeping null and empty text."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace and keeping the lowest ID. Null counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and adjust `n_chars` by the change in length. Nulls are preserved."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_personal_data(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in 1,024-token sequences."""
    chunks_df = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
