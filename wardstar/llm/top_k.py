"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Queries and candidates are cut into blocks by a hash of their ids, and each task searches one block
of candidates for one block of queries. There, every dimension is a list of the candidates sorted by
their value. The lists are read sequentially, from both ends because queries weigh them with either
sign. What has been read bounds each score from below and above, and a query is done when no
outsider's upper bound reaches its k-th lower bound. Only then are the winners' scores resolved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm import arrays

# Queries whose bounds are computed together, as rows of one matrix.
QUERY_BATCH_SIZE = 32


def quantize(
    vectors: DataFrame,
    scale: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Rows of `vec_id` and an integer `vector` with floor(scale * x) for each component x.

    Left out are rows without an id, and vectors that are null, hold a null or non-finite component,
    or have a norm so large (2^31 after scaling) that scores would not fit in 64 bits.
    """
    scaled = F.transform(vectors[vector_column], lambda x: x.cast("double") * scale)
    rows = vectors.select(
        vectors[id_column].cast("long").alias("vec_id"), scaled.alias("vector")
    )
    # This is null if anything is null; NaN counts as larger than any number.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    query_block_rows: int = 1024,
    candidate_block_rows: int = 4096,
) -> DataFrame:
    """Each query's `k` best candidates, or all if fewer: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs are as `quantize` returns them. Ties go to the smaller `vec_id`. A shorter vector
    counts as filled up with zeros. Rows that repeat an id are separate candidates, and as queries
    share one ranking. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_blocks = math.ceil(queries.count() / query_block_rows) or 1
    candidate_blocks = math.ceil(candidates.count() / candidate_block_rows) or 1

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("long")))

    def in_tiles(
        rows: DataFrame, is_query: bool, row: Column, column: Column
    ) -> DataFrame:
        placed = rows.select("vec_id", "vector", F.lit(is_query), row, column)
        return placed.toDF(
            "vec_id", "vector", "is_query", "query_block", "candidate_block"
        )

    tiles = in_tiles(queries, True, own(query_blocks), every(candidate_blocks)).union(
        in_tiles(candidates, False, every(query_blocks), own(candidate_blocks))
    )
    best_of_tiles = tiles.groupBy("query_block", "candidate_block").applyInArrow(
        lambda tile: _search_tile(tile, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = best_of_tiles.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def no_random_access_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """The rows of each query's `k` best candidates in no order, and how deep the lists were read.

    Ties go to the earlier row: a score is scaled up and the row number taken off it, so that no
    two candidates are equal.
    """
    size = len(candidates)
    largest = (
        size
        * int(np.abs(queries).sum(axis=1).max())
        * int(np.abs(candidates).max(initial=0))
    )
    # Doubles multiply fast and are exact below 2^53; beyond that, Python's integers take over.
    exact = np.float64 if largest < 2**52 else object
    weights = (
        np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(exact) * size
    )

    winners = np.empty((len(queries), k), np.int64)
    contenders = dict.fromkeys(
        range(0, len(queries), QUERY_BATCH_SIZE), np.arange(size)
    )
    for depth, least, most in _read_sorted_lists(candidates):
        worst_case = np.hstack([least, most])
        best_case = np.hstack([most, least])
        worst_case = worst_case.astype(exact)
        best_case = best_case.astype(exact)
        for first, rows in list(contenders.items()):
            batch = slice(first, first + QUERY_BATCH_SIZE)
            lower = weights[batch] @ worst_case[rows].T - rows
            upper = weights[batch] @ best_case[rows].T - rows
            may_qualify = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            if np.count_nonzero(may_qualify) == k * len(lower):
                winners[batch] = rows[np.nonzero(may_qualify)[1]].reshape(-1, k)
                del contenders[first]
            else:
                contenders[first] = rows[may_qualify.any(axis=0)]
        if not contenders:
            break
    return winners, depth


def _read_sorted_lists(
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Read all lists inwards, three quarters of the rest at a time.

    After each step, give the depth and the least and most that each value can be. A value not yet
    read lies between the next entries at the two ends of its list.
    """
    size = len(candidates)
    listed_rows = candidates.argsort(axis=0)
    listed_values = np.take_along_axis(candidates, listed_rows, axis=0)
    seen = np.zeros(candidates.shape, bool)
    values = np.zeros_like(candidates)
    depth, middle = 0, (size + 1) // 2
    while depth < middle:
        reached = middle - (middle - depth) // 4
        for stretch in (slice(depth, reached), slice(size - reached, size - depth)):
            np.put_along_axis(
                values, listed_rows[stretch], listed_values[stretch], axis=0
            )
            np.put_along_axis(seen, listed_rows[stretch], True, axis=0)
        depth = reached
        next_entry = min(depth, size - 1)
        lowest = listed_values[next_entry]
        highest = listed_values[size - 1 - next_entry]
        yield depth, np.where(seen, values, lowest), np.where(seen, values, highest)


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    width = pc.max(pc.list_value_length(tile["vector"])).as_py() or 1
    query_ids, queries = _as_matrix(tile.filter(tile["is_query"]), width)
    ids, candidates = _as_matrix(
        tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id"), width
    )
    if not len(queries) or not len(candidates):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )

    own_rows = (
        ids.searchsorted(query_ids, "right") - ids.searchsorted(query_ids)
    ).max()
    winners, _ = no_random_access_top_k(
        queries, candidates, min(k + own_rows, len(candidates))
    )
    scores = np.array(
        [candidates[rows] @ query for rows, query in zip(winners, queries)]
    )
    asked = np.broadcast_to(query_ids[:, None], winners.shape)
    wanted = (ids[winners] != asked) | (not skip_own_id)
    found = {"query_id": asked, "vec_id": ids[winners], "score": scores}
    return pa.table({name: values[wanted] for name, values in found.items()})


def _as_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    components, offsets = arrays.flatten_lists(rows["vector"].combine_chunks())
    matrix = np.zeros((rows.num_rows, width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = components
    return rows["vec_id"].to_numpy(), matrix
