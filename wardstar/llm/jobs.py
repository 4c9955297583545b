"""Jobs that run the operators on a folder of tables, replacing large outputs with checksums."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import bpe
from wardstar.llm.corpus import read_table
from wardstar.llm.exact_dedup import find_exact_duplicates
from wardstar.llm.jaccard_join import jaccard_join
from wardstar.llm.packing import pack_documents
from wardstar.llm.pii import find_personal_data
from wardstar.llm.sharding import shuffle_into_shards, write_shards
from wardstar.llm.substring_dedup import remove_repeated_passages
from wardstar.llm.top_k import quantize, top_k_search
from wardstar.llm.toxicity import ToxicityModel, score_toxicity
from wardstar.llm.toxicity_training import train_toxicity
from wardstar.llm.warc_reader import read_index, read_records
from wardstar.llm.warc_writer import write_packages
from wardstar.scratch import scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
# PII kinds that are detected by format alone, without context keywords.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster ids and link counts at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per document segment."""
    documents = read_table(spark, folder, "documents")
    segments = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages of 100 bytes or more, and summarise each cleaned document."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical copy, comparing texts after collapsing whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ZIP-packaged web archives, then read back their record metadata.

    Without an `output_dir`, the archives are temporary and last until the application ends.
    """
    pages = read_table(spark, folder, "pages")
    packages = write_packages(pages, output_dir or scratch_path(spark, "archives"))
    records = read_records(read_index(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; return digests of both."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    vocabulary = bpe.Vocabulary.from_rank_file(ranks_path)
    return bpe.encode(
        read_table(spark, folder, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for `BASE_PII_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=64)
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. One third are held out for model evaluation."""
    documents = read_table(spark, folder, "documents")
    return score_toxicity(documents, toxicity_model(documents, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `folder`, excluding the holdout set."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def shuffled_shards(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents in random order to eight shards of equal row count; return the assignments.

    Without an `output_dir`, the shards are temporary and last until the application ends.
    """
    shuffled = shuffle_into_shards(read_table(spark, folder, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return write_shards(shuffled, output_dir or scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
