"""Type-2 dimension history.

A history holds one row per version of a key, with ``is_current``,
``effective_date`` and ``end_date``; a version is valid over
``[effective_date, end_date)`` and a null end is open. Only the tracked
attributes open a new version; untracked ones keep the values of the version's
opening record.

Two ways to build it:

* ``scd2_merge`` applies one full snapshot to an existing history: a full
  outer join of the current versions with the snapshot, then each key emits
  its closed old version and/or its new one. This is the daily, incremental
  form.
* ``history_from_snapshots`` derives the whole history from a sequence of
  snapshots in one pass: one shuffle on the key, then window functions over
  each key's records in snapshot order. The result equals applying
  ``scd2_merge`` snapshot by snapshot, without a driver-side loop and without
  rescanning the history once per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, TimestampType

from starmart.functions.dates import utc_midnight

HISTORY_COLUMNS: dict[str, DataType] = {
    "is_current": BooleanType(),
    "effective_date": TimestampType(),
    "end_date": TimestampType(),
}


def ensure_columns(df: DataFrame, columns: dict[str, DataType]) -> DataFrame:
    """Append each missing column as typed nulls; existing columns stay as they are."""
    have = set(df.columns)
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in have}
    return df.withColumns(missing) if missing else df


def union_versions(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both inputs matched by column name; duplicates stay."""
    return first.unionByName(second)


def scd2_init(snapshot: DataFrame, effective: Column | None, key: str = "product_id",
              sk_name: str = "product_sk") -> DataFrame:
    """Every row becomes a current, open-ended version starting at ``effective``.

    Raises when the input already carries some but not all history columns,
    since half a history cannot be completed safely.
    """
    present = [c for c in HISTORY_COLUMNS if c in snapshot.columns]
    if present and len(present) != len(HISTORY_COLUMNS):
        raise ValueError(f"partial history columns: {present}")
    start = effective if effective is not None else F.lit(None).cast("timestamp")
    return snapshot.withColumns(
        {
            sk_name: F.col(key).cast("long"),
            "is_current": F.lit(True),
            "effective_date": start.cast("timestamp"),
            "end_date": F.lit(None).cast("timestamp"),
        }
    )


def snapshot_diff(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                  left_suffix: str = "_cur", right_suffix: str = "_new") -> DataFrame:
    """Full outer comparison by key, tagging ``both``, ``left_only`` or ``right_only``.

    Keys compare null-safely; shared non-key columns get the two suffixes.
    Plans as one sort-merge full outer join shuffling both sides on the keys.
    """
    keys = list(keys)
    left = current.select(*[F.col(k).alias(f"_lk_{k}") for k in keys],
                          *[F.col(c).alias(c + left_suffix) for c in current.columns if c not in keys],
                          F.lit(True).alias("_in_left"))
    right = incoming.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                            *[F.col(c).alias(c + right_suffix) for c in incoming.columns if c not in keys],
                            F.lit(True).alias("_in_right"))
    cond = None
    for k in keys:
        term = F.col(f"_lk_{k}").eqNullSafe(F.col(f"_rk_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, "full")
    presence = (
        F.when(F.col("_in_left").isNotNull() & F.col("_in_right").isNotNull(), F.lit("both"))
        .when(F.col("_in_left").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    key_cols = [F.coalesce(F.col(f"_lk_{k}"), F.col(f"_rk_{k}")).alias(k) for k in keys]
    rest = [c for c in joined.columns if not c.startswith(("_lk_", "_rk_", "_in_"))]
    return joined.select(*key_cols, *rest, presence.alias("presence"))


def changed(attrib_cols: Sequence[str], old_suffix: str = "_cur", new_suffix: str = "_new") -> Column:
    """True when any tracked attribute differs; null equals null."""
    terms = [~F.col(c + old_suffix).eqNullSafe(F.col(c + new_suffix)) for c in attrib_cols]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def scd2_merge(history: DataFrame, incoming: DataFrame, key: str, attrib_cols: Sequence[str],
               at: Column, sk_name: str | None = None) -> DataFrame:
    """Apply one full snapshot ``incoming`` to ``history`` at instant ``at``.

    Against current versions only: a changed tracked attribute closes the old
    version and opens one with the incoming values; no change keeps the old
    version untouched; a new key opens a version; a current key missing from
    the snapshot is closed. Closed versions pass through. The output has the
    history's columns; incoming columns it lacks are dropped, and history
    columns the snapshot lacks are null in new versions. The snapshot must
    hold one record per key.

    The history is scanned once: it is full-outer-joined to the snapshot on
    the key and ``is_current``, so closed versions never match and come out
    as they went in. Each joined row then emits its old version (kept or
    closed) and/or its new version. Because the history appears once in the
    plan, merges can be chained without the plan growing exponentially.
    """
    cols = history.columns
    value_cols = [c for c in cols if c not in (key, *HISTORY_COLUMNS, sk_name)]
    inc = ensure_columns(incoming, {c: history.schema[c].dataType for c in value_cols}).select(key, *value_cols)
    left = history.select(F.col(key).alias("_lk"), *[F.col(c).alias(c + "_cur") for c in cols if c != key],
                          F.lit(True).alias("_in_left"))
    right = inc.select(F.col(key).alias("_rk"), *[F.col(c).alias(c + "_new") for c in value_cols],
                       F.lit(True).alias("_in_right"))
    cond = F.col("_lk").eqNullSafe(F.col("_rk")) & F.col("is_current_cur")
    joined = left.join(right, cond, "full")
    has_left, has_right = F.col("_in_left").isNotNull(), F.col("_in_right").isNotNull()
    live = has_left & F.col("is_current_cur")
    is_change = has_left & has_right & changed(attrib_cols)
    close_old = live & (~has_right | is_change)
    open_new = has_right & (~has_left | is_change)
    at_ts = at.cast("timestamp")

    def old_field(c: str) -> Column:
        if c == key:
            return F.col("_lk")
        if c == "is_current":
            return F.when(close_old, F.lit(False)).otherwise(F.col("is_current_cur"))
        if c == "end_date":
            return F.when(close_old, at_ts).otherwise(F.col("end_date_cur"))
        return F.col(c + "_cur")

    def new_field(c: str) -> Column:
        if c == key:
            return F.col("_rk")
        if c == sk_name:
            return F.col("_rk").cast(history.schema[c].dataType)
        if c == "is_current":
            return F.lit(True)
        if c == "effective_date":
            return at_ts
        if c == "end_date":
            return F.lit(None).cast("timestamp")
        return F.col(c + "_new")

    old_row = F.when(has_left, F.struct(*[old_field(c).alias(c) for c in cols]))
    new_row = F.when(open_new, F.struct(*[new_field(c).alias(c) for c in cols]))
    emitted = joined.select(F.explode(F.filter(F.array(old_row, new_row), lambda r: r.isNotNull())).alias("_v"))
    return emitted.select("_v.*")


def _snapshot_calendar(run_dates: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their ordinal and the next snapshot's date.

    One row per run date, so its size is bounded by the number of days in the
    feed's history, never by the number of records; ordering it on one
    partition is therefore safe.
    """
    dates = run_dates.select("run_date").distinct()
    w = Window.orderBy("run_date")
    return dates.select(
        "run_date",
        F.row_number().over(w).alias("_snap"),
        F.lead("run_date").over(w).alias("_next_run"),
    )


def history_from_snapshots(snapshots: DataFrame, key: str, attrib_cols: Sequence[str],
                           value_cols: Sequence[str], sk_name: str,
                           run_dates: DataFrame | None = None) -> DataFrame:
    """The type-2 history produced by applying every snapshot in run-date order.

    ``snapshots`` holds one record per (run_date, key); each run date is a full
    snapshot that starts at its run date's 00:00 UTC. A record opens a version
    when its key was absent from the previous snapshot or a tracked attribute
    differs from the previous snapshot's record (null equals null); other
    records continue the open version. A version ends at the first later
    snapshot that opens a new version or lacks the key; it stays current when
    no snapshot follows.

    ``run_dates`` may name the snapshots' run dates from a cheaper source than
    the records, such as the raw feed's run_date column: picking one record
    per key is a full shuffle, and the calendar only needs the distinct dates,
    which a map-side distinct of one column finds. It must hold exactly the
    run dates present in ``snapshots``.
    """
    calendar = _snapshot_calendar(snapshots if run_dates is None else run_dates)
    # The calendar is one row per run date; broadcasting it keeps the records
    # where they are and leaves one shuffle, on the key, for the windows.
    recs = snapshots.join(F.broadcast(calendar), "run_date")
    per_key = Window.partitionBy(key).orderBy("_snap")
    prev_snap = F.lag("_snap").over(per_key)
    attrib_same = None
    for c in attrib_cols:
        term = F.col(c).eqNullSafe(F.lag(c).over(per_key))
        attrib_same = term if attrib_same is None else attrib_same & term
    opens = prev_snap.isNull() | (prev_snap != F.col("_snap") - 1) | ~attrib_same
    marked = recs.withColumn("_opens", opens.cast("int"))
    marked = marked.withColumn("_version", F.sum("_opens").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy(key, "_version").agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols], F.col("run_date")), F.col("_snap")).alias("_first"),
        F.max_by(F.col("_next_run"), F.col("_snap")).alias("_end_run"),
    )
    end = utc_midnight(F.col("_end_run"))
    return versions.select(
        F.col(key),
        *[F.col(f"_first.{c}").alias(c) for c in value_cols],
        F.col(key).cast("long").alias(sk_name),
        F.col("_end_run").isNull().alias("is_current"),
        utc_midnight(F.col("_first.run_date")).alias("effective_date"),
        end.alias("end_date"),
    )


def presence_changes(snapshots: DataFrame, key: str, value_cols: Sequence[str],
                     run_dates: DataFrame | None = None) -> DataFrame:
    """Keys that a full snapshot drops and keys that come back after a gap.

    ``snapshots`` holds one record per (run_date, key). A key is deleted by the
    snapshot right after one that held it when that snapshot lacks it; it
    returns at a snapshot that holds it when the snapshot before lacked it but
    an earlier one held it. Each event carries the run date the key was last
    seen before it, the number of snapshots it was missing from (for a return)
    and the key's values in the snapshot that holds it: the last one before a
    deletion, the returning one for a return.

    One window per key over its snapshot ordinals finds both events, so the
    records shuffle once, on the key; a record that returns and is dropped
    again right after yields both events from the same pass. Records with a
    null key name no key and are left out. ``run_dates`` is as for
    ``history_from_snapshots``, for the records with a key.
    """
    keyed = snapshots.filter(F.col(key).isNotNull())
    calendar = _snapshot_calendar(keyed if run_dates is None else run_dates)
    recs = keyed.join(F.broadcast(calendar), "run_date")
    per_key = Window.partitionBy(key).orderBy("_snap")
    prev_snap = F.lag("_snap").over(per_key)
    next_snap = F.lead("_snap").over(per_key)
    marked = recs.select(
        key, "run_date", "_snap", "_next_run", *value_cols,
        F.lag("run_date").over(per_key).alias("_prev_run"),
        (F.col("_snap") - prev_snap - 1).alias("_gap"),
        (F.col("_next_run").isNotNull() & (next_snap.isNull() | (next_snap > F.col("_snap") + 1))).alias("_dropped"),
    )
    values = [F.col(c).alias(c) for c in (key, *value_cols)]
    returned = F.when(F.col("_gap") > 0, F.struct(
        F.col("run_date").alias("snapshot_date"), F.lit("returned").alias("change"),
        F.col("_prev_run").alias("last_seen"), F.col("_gap").cast("int").alias("missed_snapshots"), *values))
    deleted = F.when(F.col("_dropped"), F.struct(
        F.col("_next_run").alias("snapshot_date"), F.lit("deleted").alias("change"),
        F.col("run_date").alias("last_seen"), F.lit(None).cast("int").alias("missed_snapshots"), *values))
    events = marked.select(F.explode(F.filter(F.array(returned, deleted), lambda e: e.isNotNull())).alias("_e"))
    return events.select(*[F.col(f"_e.{c}") for c in ("snapshot_date", key, "change", "last_seen",
                                                       "missed_snapshots", *value_cols)])


def integrity_report(history: DataFrame, key: str) -> DataFrame:
    """Invariant violations of a history, one row per rule.

    Per-key rules (more than one current version, overlapping validity) are
    found with one window over each key's versions ordered by start; the
    others are row rules. Everything ends in one aggregation.
    """
    w = Window.partitionBy(key).orderBy(F.col("effective_date").asc_nulls_first(), F.col("end_date").asc_nulls_last())
    prev_exists = F.lag(F.lit(1)).over(w).isNotNull()
    # Sorted by start, a key overlaps exactly when some version starts before
    # the running maximum end of the versions before it (an open end counts as
    # infinite). A zero-length version [t, t) is empty and never overlaps.
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    run_max_end = F.max(F.coalesce(F.col("end_date"), far)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    nonempty = F.col("end_date").isNull() | (F.col("end_date") > F.col("effective_date"))
    flagged = history.select(
        key, "is_current", "effective_date", "end_date",
        (prev_exists & nonempty & (F.col("effective_date") < run_max_end)).alias("_overlaps"),
    )
    per_key = flagged.groupBy(key).agg(
        F.count_if(F.col("is_current")).alias("_currents"),
        F.bool_or(F.col("_overlaps")).alias("_overlap"),
        F.count_if(F.col("is_current") & F.col("end_date").isNotNull()).alias("_cur_end"),
        F.count_if(~F.col("is_current") & F.col("end_date").isNull()).alias("_closed_open"),
        F.count_if(F.col("end_date") < F.col("effective_date")).alias("_backwards"),
        F.count(F.lit(1)).alias("_versions"),
    )
    totals = per_key.agg(
        F.count_if(F.col("_currents") > 1).alias("multiple_current"),
        F.count_if(F.col(key).isNotNull() & F.col("_overlap")).alias("overlap"),
        F.coalesce(F.sum("_cur_end"), F.lit(0)).alias("current_with_end"),
        F.coalesce(F.sum("_closed_open"), F.lit(0)).alias("closed_without_end"),
        F.coalesce(F.sum("_backwards"), F.lit(0)).alias("end_before_start"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_versions"))), F.lit(0)).alias("null_key"),
    )
    rules = ["multiple_current", "overlap", "current_with_end", "closed_without_end", "end_before_start", "null_key"]
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])
    return totals.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)
