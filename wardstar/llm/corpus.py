"""DataFrame helpers shared by the operators: input column selection and scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.scratch import scratch_path, scratch_scope


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return documents.select(
        documents[id_column].cast("long").alias("doc_id"),
        F.coalesce(documents[text_column], F.lit("")).alias("text"),
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, for one plan at any scale."""
    return df.hint("merge")


def filter_and_deduplicate(
    documents: DataFrame,
    key_columns: Sequence[Column],
    filter_keys: DataFrame,
    how: str,
) -> DataFrame:
    """Filter documents by key and keep one row per key, in a single shuffle.

    `how` selects the keys that are in `filter_keys` ("left_semi") or not in it ("left_anti").
    A key is an id and a text hash, so rows with null or duplicate ids remain distinguishable and
    are distributed across tasks. `filter_keys` must have those two columns.
    """
    row = F.struct(*(f"`{name}`" for name in documents.columns))
    keyed_rows = documents.select(
        F.concat_ws(":", *key_columns).alias("key"), row.alias("row")
    )
    join_keys = filter_keys.select(F.concat_ws(":", *filter_keys.columns).alias("key"))
    return (
        keyed_rows.join(disable_broadcast(join_keys), "key", how)
        .dropDuplicates(["key"])
        .select("row.*")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `compute` to shared scratch storage and free its intermediate data."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
