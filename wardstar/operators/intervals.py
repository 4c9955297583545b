"""Match events to time windows at linear cost, avoiding the quadratic cost of a range join.

A window excludes its start and includes its end: time < event <= time + days. Time columns must
be both dates or both timestamps. Null keys and null times never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import add_days, as_date
from wardstar.operators.joins import lookup, union_all
from wardstar.operators.scans import last_non_null, ordered, running_total


def events_in_windows(
    events: DataFrame,
    windows: DataFrame,
    *,
    key: str,
    event_time: str,
    window_time: str,
    days: int,
    label: str,
) -> DataFrame:
    """Return one row per event and distinct `label` of the windows that contain it.

    Time is split into buckets as long as a window, so a window covers the end of one bucket and
    the start of the next. All windows with the same key and label therefore reduce to two bounds
    per bucket, the earliest start and the latest end, which events look up with an equi-join.
    """
    if days < 1:
        raise ValueError(f"a window lasts at least one day, not {days}")

    def to_bucket(time_col: str) -> Column:
        return F.floor(F.unix_date(as_date(time_col)) / days)

    def make_bounds(bucket: Column, start: Column, end: Column) -> Column:
        return F.struct(
            bucket.alias("_period"), start.alias("_opens"), end.alias("_closes")
        )

    bucket_bounds = F.array(
        make_bounds(to_bucket(window_time), F.col(window_time), F.lit(None)),
        make_bounds(
            to_bucket(window_time) + 1, F.lit(None), add_days(window_time, days)
        ),
    )
    coverage = (
        windows.filter(_has_key_and_time(key, window_time))
        .select(key, label, F.inline(bucket_bounds))
        .groupBy(key, "_period", label)
        .agg(F.min("_opens").alias("_opens"), F.max("_closes").alias("_closes"))
    )
    bucketed = events.filter(_has_key_and_time(key, event_time)).withColumn(
        "_period", to_bucket(event_time)
    )
    return (
        lookup(bucketed, coverage, [key, "_period"])
        .filter(
            (F.col(event_time) > F.col("_opens"))
            | (F.col(event_time) <= F.col("_closes"))
        )
        .select(*events.columns, label)
    )


def summarize_windows(
    windows: DataFrame,
    events: DataFrame,
    *,
    key: str,
    row_id: str,
    window_time: str,
    event_time: str,
    days: int,
) -> DataFrame:
    """Return one row per window: `row_id`, `window_time`, `event_count` and `first_event`.

    `first_event` is a struct of the earliest event's `time` and `id` (ties broken by smallest id),
    or null for an empty window. A single backward scan counts the events after each window's start
    and after its end; the difference is the number of events in the window.
    """
    # Events sort first on equal times, which makes window starts exclusive and ends inclusive.
    event_kind, start_kind, end_kind = 0, 1, 2
    boundaries = F.array(
        F.struct(F.col(window_time).alias("time"), F.lit(start_kind).alias("kind")),
        F.struct(
            add_days(window_time, days).alias("time"), F.lit(end_kind).alias("kind")
        ),
    )
    timeline = windows.filter(_has_key_and_time(key, window_time)).select(
        key, row_id, F.inline(boundaries)
    )
    timeline = timeline.unionByName(
        events.filter(_has_key_and_time(key, event_time)).select(
            key,
            row_id,
            F.col(event_time).alias("time"),
            F.lit(event_kind).alias("kind"),
        )
    )
    is_event = F.col("kind") == event_kind
    is_start = F.col("kind") == start_kind
    scanned = ordered(timeline, ["time", "kind", row_id], [key]).scan_backwards(
        later=running_total(is_event.cast("int")),
        upcoming=last_non_null(
            F.when(is_event, F.struct("time", F.col(row_id).alias("id")))
        ),
    )
    first_event = F.struct(
        F.col("first_time").alias("time"), F.col("first_id").alias("id")
    )
    matched = (
        scanned.rows.filter(~is_event)
        .groupBy(key, row_id)
        .agg(
            F.min("time").alias(window_time),
            F.sum(F.when(is_start, 1).otherwise(-1) * F.col("later")).alias(
                "event_count"
            ),
            F.max(F.when(is_start, F.col("upcoming.time"))).alias("first_time"),
            F.max(F.when(is_start, F.col("upcoming.id"))).alias("first_id"),
        )
        .withColumn("first_event", F.when(F.col("event_count") > 0, first_event))
        .select(row_id, window_time, "event_count", "first_event")
    )
    unmatchable = windows.filter(~_has_key_and_time(key, window_time)).select(
        row_id, window_time, F.lit(0).cast("long").alias("event_count")
    )
    return union_all([matched, unmatchable])


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    *,
    key: str,
    row_order: Sequence[str],
    other_order: Sequence[str | Column],
    name: str,
    forward: bool = False,
    allow_equal: bool = True,
) -> DataFrame:
    """Join each left row to the nearest earlier right row with the same key, as the struct `name`.

    `row_order` (left) and `other_order` (right) each hold a time and a unique numeric tiebreaker.
    On equal times the largest tiebreaker is chosen. With `forward`, the nearest later row and the
    smallest tiebreaker are chosen. All left rows are kept; the struct is null for unmatched rows.
    """
    left_time, left_tiebreaker = row_order
    right_time, right_tiebreaker = other_order
    left_side = 1 if allow_equal != forward else -1
    probes = left_df.filter(_has_key_and_time(key, left_time)).withColumns(
        {
            "_time": F.col(left_time),
            "_side": F.lit(left_side),
            "_number": F.col(left_tiebreaker),
        }
    )
    payload = F.struct(*(column for column in right_df.columns if column != key))
    candidates = (
        right_df.select(key, right_time, F.lit(0), right_tiebreaker, payload)
        .toDF(key, "_time", "_side", "_number", "_payload")
        .filter(_has_key_and_time(key, "_time"))
    )
    timeline = ordered(
        union_all([probes, candidates]), ["_time", "_side", "_number"], [key]
    )
    scan = timeline.scan_backwards if forward else timeline.scan
    matched = scan(**{name: last_non_null("_payload")}).rows.filter(
        F.col("_side") == left_side
    )
    return union_all(
        [
            matched.select(*left_df.columns, name),
            left_df.filter(~_has_key_and_time(key, left_time)),
        ]
    )


def _has_key_and_time(key: str, time_col: str) -> Column:
    return F.col(key).isNotNull() & F.col(time_col).isNotNull()
