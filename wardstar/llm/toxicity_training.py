"""Training of the toxicity model's insult lexicon and calibration from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm import arrays, shingles
from wardstar.llm.corpus import select_id_and_text
from wardstar.llm.toxicity import (
    BLOCK_BYTES,
    STEM_LENGTHS,
    ToxicityModel,
    build_features,
    match_clauses,
    tokenize,
)
from wardstar.scratch import materialize, scratch_scope

# A term is an insult if it is this many times more frequent in toxic texts and the difference is
# significant. Evidence is the log-likelihood ratio against equal frequency in both classes.
MIN_RATE_RATIO = 10
MIN_EVIDENCE = 9
MIN_STEM_WORDS = 5
MAX_TERMS = 2_000

# An example is a near-duplicate if earlier examples share COPIED_SHINGLES of its MinHash values.
SAMPLED_SHINGLES = 16
COPIED_SHINGLES = 5
SHINGLE_WORDS = 5

# Regularization strength towards the untrained calibration, which dominates when labels are scarce.
PRIOR_STRENGTH = 0.3
NEWTON_STEPS = 50


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    untrained: ToxicityModel = ToxicityModel(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on up to `max_examples` labelled documents, sampled by a hash of their id.

    Labels are 0 or 1; null labels and ids are ignored. An id with multiple labels is toxic if any
    of them is 1. Near-duplicates are counted once. Returns the untrained model unless both classes
    are present.
    """
    spark = documents.sparkSession
    sampled_labels = (
        labels.select(labels[id_column].cast("long"), labels[label_column].cast("int"))
        .toDF("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("label") > 0).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope(spark):
        # `max_examples` bounds the size of these broadcasts and the feature rows collected below.
        labelled = select_id_and_text(documents, id_column, text_column).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        labelled = materialize(labelled)
        examples = labelled.join(
            F.broadcast(_get_deduplicated_ids(labelled)), "doc_id", "left_semi"
        )
        if examples.select("is_toxic").distinct().count() < 2:
            return untrained
        model = _learn_insult_terms(untrained, examples)
        matched = examples.select(
            "is_toxic", match_clauses(F.col("text"), model).alias("matches")
        )
        rows = np.array(
            sorted(
                matched.select("is_toxic", *build_features(F.col("matches"))).collect()
            )
        )
    return replace(
        model, calibration=_fit_logistic(rows[:, 1:], rows[:, 0], model.calibration)
    )


def _get_deduplicated_ids(examples: DataFrame) -> DataFrame:
    """Return the ids that remain after removing near-duplicates.

    Without this, every word in a heavily duplicated toxic text would appear toxic.
    """

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_size(batches, "text", BLOCK_BYTES):
            shingle_sets = shingles.compute_shingle_sets(block["text"], SHINGLE_WORDS)
            minhashes = np.concatenate(
                [
                    shingles.compute_minhash_signature(s, SAMPLED_SHINGLES)
                    for s in shingle_sets
                ]
            )
            doc_ids = np.repeat(block["doc_id"].to_numpy(), SAMPLED_SHINGLES)
            yield pa.record_batch(
                {"doc_id": doc_ids, "token": minhashes.astype(np.int64)}
            )

    signatures = examples.mapInArrow(sample_shingles, "doc_id long, token long")
    first_occurrences = signatures.groupBy("token").agg(F.min("doc_id").alias("doc_id"))
    is_original = F.col("count") > SAMPLED_SHINGLES - COPIED_SHINGLES
    return materialize(first_occurrences.groupBy("doc_id").count().filter(is_original))


def _learn_insult_terms(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Add words predictive of toxicity, then stems of words too rare to evaluate individually."""
    partial_counts = examples.mapInArrow(
        _count_words, "term string, toxic long, clean long"
    )
    word_counts = materialize(_aggregate_term_counts(partial_counts))
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return model
    base_rate = toxic_total / (toxic_total + clean_total)
    insults = _select_terms(word_counts, base_rate)

    lengths = F.filter(
        F.lit(list(STEM_LENGTHS)), lambda length: length <= F.length("term")
    )
    prefixes = F.transform(lengths, lambda length: F.left("term", length))
    remaining_words = word_counts.filter(~F.col("term").isin(list(insults)))
    stems = _aggregate_term_counts(
        remaining_words.withColumn("term", F.explode(prefixes))
    )
    stems = _select_terms(
        stems.filter(F.col("toxic_parts") >= MIN_STEM_WORDS), base_rate
    )
    return replace(
        model, insults={**model.insults, **insults}, stems={**model.stems, **stems}
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic and clean texts, per block."""
    for block in arrays.rebatch_by_size(batches, "text", BLOCK_BYTES):
        vocabulary, token_ids, offsets = tokenize(block["text"])
        pairs = np.sort(
            token_ids.astype(np.int64) * block.num_rows
            + arrays.offsets_to_parent_indices(offsets)
        )
        term_ids, rows = np.divmod(pairs[arrays.is_run_start(pairs)], block.num_rows)
        is_toxic = block["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        yield pa.record_batch(
            {
                "term": pa.array(vocabulary, pa.string()),
                "toxic": np.bincount(term_ids[is_toxic], minlength=len(vocabulary)),
                "clean": np.bincount(term_ids[~is_toxic], minlength=len(vocabulary)),
            }
        )


def _aggregate_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.count_if(F.col("toxic") > 0).alias("toxic_parts"),
    )


def _select_terms(counts: DataFrame, base_rate: float) -> dict[str, float]:
    """Select terms predictive of toxicity, weighted by their smoothed fraction of toxic uses."""
    toxic, clean = F.col("toxic"), F.col("clean")
    total = toxic + clean
    evidence = toxic * F.log(toxic / total / base_rate) + F.coalesce(
        clean * F.log(clean / total / (1 - base_rate)), F.lit(0)
    )
    is_predictive = toxic / base_rate >= MIN_RATE_RATIO * clean / (1 - base_rate)
    top_terms = counts.filter(is_predictive & (evidence >= MIN_EVIDENCE)).orderBy(
        -evidence, "term"
    )
    return {
        row.term: row.toxic / (row.toxic + row.clean + 1)
        for row in top_terms.take(MAX_TERMS)
    }


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit logistic regression with a Gaussian prior, using Newton's method with clipped steps."""
    weights = np.array(prior)
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(np.linalg.norm(step), 1)
    return tuple(weights.tolist())
