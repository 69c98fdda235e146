"""Landed chart rows: positional binding, version resolution and quarantine.

A position ``(chart_id, id)`` can be delivered many times: exact repeats,
re-deliveries and corrections. The current version is the one with the latest
``loaded_at``; if that instant carries versions that differ in value or url the
position is conflicting and is quarantined.

Resolution is one aggregation keyed on ``(chart_id, id)`` whose state is a
pair of structs:

* ``hi`` = max of (loaded_at, value, url, batch_id): the latest instant, the
  largest version at that instant and its largest batch id;
* ``lo`` = min of (-loaded_at, value, url): the latest instant and the smallest
  version at it.

A position conflicts exactly when ``hi`` and ``lo`` disagree on (value, url).
Both are max/min aggregates, so the state is associative, commutative and
idempotent: batches can be merged in any grouping or order, and a batch merged
twice changes nothing. The same state therefore serves the batch job, the
incremental upsert and the streaming ingest.

Nearly all positions come once, so landed rows are dealt out by position first and
sorted only there. Combining them before the shuffle would sort every row twice and
send its texts twice, once in each struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilecast.config import materialize
from tilecast.functions.text import blank_to_null

KEY = ["chart_id", "id"]
CLEAN_COLUMNS = ["chart_id", "id", "value", "url", "batch_id", "loaded_at"]

NULL_ID = "null_id"
CONFLICTING_VERSION = "conflicting_version"


def project_rows(chart_rows: DataFrame) -> DataFrame:
    """Bind landed rows to (chart_id, id, value, url); the empty string becomes NULL, nothing else changes."""
    return chart_rows.select(
        "chart_id",
        "id",
        blank_to_null(F.col("value")).alias("value"),
        blank_to_null(F.col("url")).alias("url"),
    )


def _landed(chart_rows: DataFrame, more: list[str] | None = None) -> DataFrame:
    return chart_rows.select(
        *(c for c in more or [] if c not in CLEAN_COLUMNS),
        "chart_id",
        "id",
        blank_to_null(F.col("value")).alias("value"),
        blank_to_null(F.col("url")).alias("url"),
        "batch_id",
        "loaded_at",
    )


def _state_aggregates() -> list[Column]:
    return [
        F.max(F.struct("loaded_at", "value", "url", "batch_id")).alias("hi"),
        F.min(F.struct((-F.unix_micros("loaded_at")).alias("neg_loaded"), "value", "url")).alias("lo"),
    ]


def version_state(chart_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per-position version state of landed rows with a non-NULL id (see module docstring).

    ``by`` adds leading grouping columns, e.g. ``["batch_id"]`` for one state per batch.
    """
    landed = _landed(chart_rows, by).where(F.col("id").isNotNull()).repartition(*KEY)
    return landed.groupBy(*(by or []), *KEY).agg(*_state_aggregates())


def merge_states(*states: DataFrame) -> DataFrame:
    """Merge version states of several deliveries into one; order and repeats do not matter."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.repartition(*KEY).groupBy(*KEY).agg(
        F.max("hi").alias("hi"),
        F.min("lo").alias("lo"),
    )


def _is_conflicting(state: DataFrame) -> Column:
    return ~(
        state["hi.value"].eqNullSafe(state["lo.value"]) & state["hi.url"].eqNullSafe(state["lo.url"])
    )


def resolved_rows(state: DataFrame) -> DataFrame:
    """The largest latest version of every position, and whether others of that time conflict with it."""
    latest = [F.col(f"hi.{c}").alias(c) for c in CLEAN_COLUMNS if c not in KEY]
    return state.select(*KEY, *latest, _is_conflicting(state).alias("conflicting"))


def current_rows(state: DataFrame) -> DataFrame:
    """The clean rows held by a version state: one current version per non-conflicting position."""
    return resolved_rows(state).where("NOT conflicting").drop("conflicting")


def conflicting_keys(state: DataFrame) -> DataFrame:
    return state.where(_is_conflicting(state)).select(*KEY)


def conflicting_versions(state: DataFrame) -> DataFrame:
    """The largest and the smallest version of every conflicting position at its latest time, with the reason."""
    versions = F.array(*[F.struct(f"{side}.value", f"{side}.url") for side in ("hi", "lo")])
    return state.where(_is_conflicting(state)).select(
        *KEY, F.col("hi.loaded_at").alias("loaded_at"), F.inline(versions), F.lit(CONFLICTING_VERSION).alias("reason")
    )


def clean_rows(chart_rows: DataFrame) -> DataFrame:
    """One current row per (chart_id, id): chart_id, id, value, url, batch_id, loaded_at."""
    return current_rows(version_state(chart_rows))


def quarantined_rows(chart_rows: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Landed rows that cannot be placed, with a reason: null_id or conflicting_version.

    Every landed row of a conflicting position is quarantined, whatever its time. ``conflicts``
    are the keys of these positions, if they are known already.
    """
    landed = _landed(chart_rows)
    null_ids = landed.where(F.col("id").isNull()).withColumn("reason", F.lit(NULL_ID))
    if conflicts is None:
        conflicts = conflicting_keys(version_state(chart_rows))
    conflicted = (
        landed.where(F.col("id").isNotNull())
        .join(conflicts, KEY, "left_semi")
        .withColumn("reason", F.lit(CONFLICTING_VERSION))
    )
    return null_ids.unionByName(conflicted)


def rows_as_of(chart_rows: DataFrame, cutoff) -> DataFrame:
    """Landed rows visible at ``cutoff`` (loaded_at <= cutoff); the filter reaches the Parquet scan."""
    return chart_rows.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp"))


def withdrawal_changes(chart_rows: DataFrame, batch_id: int) -> DataFrame:
    """chart_id, id, change, value, url of the positions whose clean row differs without the batch.

    'removed': there is none without the batch. 'added': there was none because of the batch's conflict.
    'changed': value or url differs; both are those without the batch. Only positions
    that the batch has rows for are resolved, once for the batch and once for the others.
    """
    of_batch = F.col("batch_id") == batch_id
    touched = materialize(chart_rows.where(of_batch & F.col("id").isNotNull()).select(*KEY).distinct())
    rows = chart_rows.join(touched, KEY, "left_semi").withColumn("withdrawn", of_batch)
    states = materialize(version_state(rows, by=["withdrawn"]))
    before = current_rows(merge_states(states.drop("withdrawn"))).select(*KEY, F.struct("value", "url").alias("before"))
    after = current_rows(states.where("NOT withdrawn")).select(*KEY, F.struct("value", "url").alias("after"))
    change = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added").otherwise("changed")
    differs = before.join(after, KEY, "full").where(~F.col("before").eqNullSafe(F.col("after")))
    return differs.select(*KEY, change.alias("change"), "after.value", "after.url")
