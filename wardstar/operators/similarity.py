"""Fuzzy string matching using blocking keys instead of pairwise comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.columns import integer_divide
from wardstar.operators.joins import lookup
from wardstar.operators.sizing import reusable

SEGMENTS = 4


def earliest_one_edit_apart(texts: DataFrame) -> DataFrame:
    """For each `id`, find the smallest `earlier_id` in its block at an edit distance of exactly 1.

    `texts` has one row per `block` and `text`, with an `id`, and is read twice. Ids that match no
    smaller id are omitted.

    Two texts are one edit apart if and only if they share a pattern: the text with a wildcard that
    either replaces one code point or is inserted between two. A pattern is shared by at most one
    text per character of the alphabet, so groups stay small. An edit affects only one segment, so
    wildcards are generated for a segment only if another text is identical outside that segment.
    """
    text, length = F.col("text"), F.length("text")

    def make_pattern(wildcard_pos: Column, width: int) -> Column:
        remainder = F.concat(
            F.left(text, wildcard_pos), F.substr(text, wildcard_pos + width + 1)
        )
        return F.when(wildcard_pos + width <= length, remainder)

    # Segment boundaries use the length of the shorter text in a pair: this length, or one less.
    shorter_length = F.col("shorter")
    segment = F.col("segment")
    segment_start, segment_end = (
        integer_divide(shorter_length * index, SEGMENTS).cast("int")
        for index in (segment, segment + 1)
    )
    prefix_and_suffix = F.left(text, segment_start), F.right(
        text, shorter_length - segment_end
    )
    segmented = (
        texts.withColumn("shorter", F.explode(F.array(length, length - 1)))
        .withColumn("segment", F.explode(F.lit(list(range(SEGMENTS)))))
        .withColumn(
            "rest", F.xxhash64("block", shorter_length, segment, *prefix_and_suffix)
        )
    )
    shared_hashes = (
        segmented.groupBy("rest").count().where(F.col("count") > 1).select("rest")
    )
    candidates = lookup(segmented, reusable(shared_hashes), "rest", "left_semi")

    wildcard_pos = F.col("hole")
    return (
        candidates.withColumn("hole", F.explode(F.sequence(segment_start, segment_end)))
        .withColumn(
            "around",
            F.explode(
                F.array(make_pattern(wildcard_pos, 0), make_pattern(wildcard_pos, 1))
            ),
        )
        .where(F.col("around").isNotNull())
        .withColumn(
            "smallest", F.min("id").over(Window.partitionBy("block", "hole", "around"))
        )
        .where(F.col("smallest") < F.col("id"))
        .groupBy("id")
        .agg(F.min("smallest").alias("earlier_id"))
    )


def spelling_classes(df: DataFrame, label_col: str) -> DataFrame:
    """Return each distinct non-null label with its count (`uses`) and normalized form (`folded`).

    Normalization lowercases and strips accents. Spark has no Unicode decomposition and its
    collations are too broad (equating 'ø' with 'o'), so a pandas UDF handles the distinct labels.
    """

    @F.pandas_udf("string")
    def normalize_labels(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFD").map(
            lambda text: "".join(
                c for c in text if unicodedata.category(c)[0] != "M"
            ).lower(),
            na_action="ignore",
        )

    by_label = df.where(F.col(label_col).isNotNull()).groupBy(label_col)
    return by_label.agg(F.count("*").alias("uses")).withColumn(
        "folded", normalize_labels(label_col)
    )
