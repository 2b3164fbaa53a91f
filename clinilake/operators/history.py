"""Provider roster history: Type 2 snapshots by the timestamp rule.

A history holds one row per version of a provider: the eight roster
columns plus ``dbt_scd_id`` (version id), ``dbt_updated_at``,
``dbt_valid_from`` and ``dbt_valid_to`` (half-open validity; NULL = open).

Rules of a snapshot merge, per provider key of the source:

1. no open version -> a new open version is inserted;
2. source ``updated_at`` strictly later than the open version's -> the open
   version is closed at that instant and a new one opened, even if no
   attribute changed;
3. an equal, earlier or NULL ``updated_at`` on either side changes nothing;
4. keys missing from the source, and quarantined keys (NULL or repeated in
   the source), stay as they are.

Every operator here is a set-based plan (joins, aggregations, windows over
per-provider day rows); none loops over keys or days on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinilake.functions.metrics import as_date, from_cents, money_sum
from clinilake.schemas import HISTORY_COLUMNS, ROSTER_COLUMNS

KEY = "provider_id"
ATTRIBUTES = ["specialty", "region_id", "active_flag"]


def _ts_null() -> Column:
    return F.lit(None).cast(T.TimestampNTZType())


def backfill_updated_at(roster: DataFrame, from_column: str = "hire_date") -> DataFrame:
    """Add ``updated_at`` (``from_column`` at midnight, no zone) if the column is missing.

    An existing ``updated_at`` is left alone, NULLs included, so applying
    this twice is the same as once.
    """
    if "updated_at" in roster.columns:
        return roster
    return roster.withColumn("updated_at", as_date(from_column).cast(T.TimestampNTZType()))


def scd_id(key: Column | str, updated_at: Column | str) -> Column:
    """Lowercase hex MD5 of key, '|', and updated_at as text; NULL parts are empty."""
    k = F.col(key) if isinstance(key, str) else key
    u = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    return F.md5(F.concat(F.coalesce(k.cast("string"), F.lit("")), F.lit("|"),
                          F.coalesce(u.cast("string"), F.lit(""))))


def usable_changes(changes: DataFrame) -> DataFrame:
    """Changes with a timestamp, redeliveries (equal rows) counted once."""
    return changes.where(F.col("updated_at").isNotNull()).distinct()


def _last_set(attr: str) -> Column:
    """Value of the latest change (by updated_at, then change_seq) that sets ``attr``."""
    order = F.when(F.col(attr).isNotNull(), F.struct("updated_at", "change_seq"))
    return F.max_by(attr, order)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per provider: the last non-NULL value of each attribute and the greatest updated_at."""
    return usable_changes(changes).groupBy(KEY).agg(
        *[_last_set(a).alias(f"_new_{a}") for a in ATTRIBUTES],
        F.max("updated_at").alias("_new_updated_at"),
    )


def changes_in_force(changes: DataFrame) -> DataFrame:
    """The changes that still count: per provider the last one to set each attribute, and the last of all.

    Applying them gives the same roster as applying all ``changes``, and they
    can be joined by later deliveries in any order.
    """
    rank = F.struct("updated_at", "change_seq")
    columns = ["change_seq", KEY, *ATTRIBUTES, "updated_at"]

    def only(kept: str | None) -> Column:
        return F.struct(*[
            F.when(F.lit(c == kept), F.col(c)).alias(c) if c in ATTRIBUTES else F.col(c) for c in columns
        ])

    last = [F.max_by(only(a), F.when(F.col(a).isNotNull(), rank)).alias(f"_{a}") for a in ATTRIBUTES]
    kept = usable_changes(changes).groupBy(KEY).agg(*last, F.max_by(only(None), rank).alias("_last"))
    each = F.explode(F.array(*[f"_{a}" for a in ATTRIBUTES], "_last")).alias("change")
    return kept.select(each).where(F.col("change").isNotNull()).select("change.*")


def apply_roster_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite changed attributes and move updated_at, for known providers only.

    Changes are reduced to one row per provider first (a partial
    aggregation, safe for a provider receiving a large share of the feed),
    then left-joined to the roster, so every row of a repeated provider_id
    gets the same values and unknown providers do nothing.
    """
    latest = latest_changes(changes)
    r = roster.alias("r")
    j = r.join(latest.alias("c"), F.col(f"r.{KEY}") == F.col(f"c.{KEY}"), "left")
    out = []
    for c in roster.columns:
        if c in ATTRIBUTES or c == "updated_at":
            out.append(F.coalesce(F.col(f"c._new_{c}"), F.col(f"r.{c}")).alias(c))
        else:
            out.append(F.col(f"r.{c}").alias(c))
    return j.select(*out)


def split_snapshot_source(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows with a non-NULL provider_id found on exactly one row, and the rest.

    The clean side is one aggregation keyed by provider_id that keeps the
    row itself when the key has a single row, so no join is needed and a
    repeated key costs one partial row per task.
    """
    cols = [c for c in ROSTER_COLUMNS if c in roster.columns]
    g = roster.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*cols)).alias("_row")
    )
    clean = g.where(F.col("_n") == 1).select("_row.*")
    repeated = g.where(F.col("_n") > 1).select(KEY)
    quarantined = (
        roster.join(repeated, KEY, "left_semi").select(*roster.columns).withColumn("reason", F.lit("repeated_key"))
        .unionByName(roster.where(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key")))
    )
    return clean, quarantined


def _opened(source: str = "") -> list[Column]:
    """The columns of the open version that a source row starts; ``source`` stands before its column names."""
    updated_at = F.col(f"{source}updated_at")
    return [
        *[F.col(f"{source}{c}").alias(c) for c in ROSTER_COLUMNS],
        scd_id(F.col(f"{source}{KEY}"), updated_at).alias("dbt_scd_id"),
        updated_at.alias("dbt_updated_at"),
        updated_at.alias("dbt_valid_from"),
        _ts_null().alias("dbt_valid_to"),
    ]


def scd2_initial(source_clean: DataFrame) -> DataFrame:
    """First snapshot: one open version per clean source row."""
    return source_clean.select(*_opened())


def _met(open_versions: DataFrame, source_clean: DataFrame) -> tuple[DataFrame, Column]:
    """Open versions (``o``) joined with the source rows (``s``) of their providers, and whether a source row is later."""
    o = open_versions.select(*HISTORY_COLUMNS).alias("o")
    s = source_clean.select(*ROSTER_COLUMNS).alias("s")
    later = F.coalesce(F.col("s.updated_at") > F.col("o.dbt_updated_at"), F.lit(False))
    return o.join(s, F.col(f"o.{KEY}") == F.col(f"s.{KEY}"), "full_outer"), later


def _changed_versions(met: DataFrame, later: Column) -> DataFrame:
    """The versions that the source opens, each with the one that it closes, if any; the join is read once for both."""
    has_open, has_source = F.col(f"o.{KEY}").isNotNull(), F.col(f"s.{KEY}").isNotNull()
    closed = [F.col(f"o.{c}").alias(c) for c in HISTORY_COLUMNS if c != "dbt_valid_to"]
    closed.append(F.col("s.updated_at").alias("dbt_valid_to"))
    both = F.explode(F.array(F.struct(*_opened("s.")), F.when(has_open, F.struct(*closed)))).alias("version")
    return met.where(has_source & (~has_open | later)).select(both).where(F.col("version").isNotNull()).select("version.*")


def scd2_changes(history: DataFrame, source_clean: DataFrame) -> DataFrame:
    """What the next snapshot adds to a log of versions: those that it closes, and those that it opens."""
    return _changed_versions(*_met(history.where(F.col("dbt_valid_to").isNull()), source_clean))


def scd2_merge(history: DataFrame, source_clean: DataFrame) -> DataFrame:
    """Next snapshot of ``history`` from ``source_clean`` by the timestamp rule.

    Closed versions pass through untouched; only open versions meet the
    source, in one join keyed by provider_id where both sides hold at most
    one row per key.
    """
    closed = history.where(F.col("dbt_valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    met, later = _met(history.where(F.col("dbt_valid_to").isNull()), source_clean)
    kept = met.where(F.col(f"o.{KEY}").isNotNull() & ~later).select(*[F.col(f"o.{c}").alias(c) for c in HISTORY_COLUMNS])
    return closed.unionByName(kept).unionByName(_changed_versions(met, later))


def replay_roster_changes(roster_clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Full history from replaying the change feed one calendar day at a time.

    Equivalent to: start from :func:`scd2_initial`, then for each day in
    ascending order apply that day's changes to the roster (last non-NULL
    value per attribute, updated_at = the day's greatest) and merge.

    Because a day's greatest timestamp is later than every earlier day's, a
    day opens a version exactly when its greatest timestamp is later than
    the provider's initial updated_at, and the state recorded is the base
    row with, per attribute, the last value set on or before that day.  So
    the replay is computed in one pass: changes are reduced to one row per
    provider and day (partial aggregation), a window per provider over
    those day rows carries the values forward, and a second window links
    each version to the next one's start.
    """
    base = roster_clean.select(*ROSTER_COLUMNS).alias("b")
    day_rows = usable_changes(changes).groupBy(KEY, F.to_date("updated_at").alias("_day")).agg(
        *[_last_set(a).alias(f"_day_{a}") for a in ATTRIBUTES],
        F.max("updated_at").alias("_day_ts"),
    )
    running = Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = day_rows.select(
        KEY, "_day", "_day_ts",
        *[F.last(f"_day_{a}", ignorenulls=True).over(running).alias(f"_cur_{a}") for a in ATTRIBUTES],
    ).alias("d")
    # Only known, clean providers take part; others are ignored.
    j = carried.join(base, F.col(f"d.{KEY}") == F.col(f"b.{KEY}"), "inner")
    opens = j.where(F.col("b.updated_at").isNotNull() & (F.col("d._day_ts") > F.col("b.updated_at")))
    versions = opens.select(
        *[
            (F.coalesce(F.col(f"d._cur_{c}"), F.col(f"b.{c}")) if c in ATTRIBUTES
             else F.col("d._day_ts") if c == "updated_at" else F.col(f"b.{c}")).alias(c)
            for c in ROSTER_COLUMNS
        ]
    )
    nxt = Window.partitionBy(KEY).orderBy("updated_at")
    later_versions = versions.select(
        *ROSTER_COLUMNS,
        scd_id(KEY, "updated_at").alias("dbt_scd_id"),
        F.col("updated_at").alias("dbt_updated_at"),
        F.col("updated_at").alias("dbt_valid_from"),
        F.lead("updated_at").over(nxt).alias("dbt_valid_to"),
    )
    first_open = versions.groupBy(KEY).agg(F.min("updated_at").alias("_closed_at"))
    initial = scd2_initial(roster_clean).alias("i").join(
        first_open.alias("f"), F.col(f"i.{KEY}") == F.col(f"f.{KEY}"), "left"
    ).select(
        *[F.col(f"i.{c}").alias(c) for c in HISTORY_COLUMNS if c != "dbt_valid_to"],
        F.col("f._closed_at").alias("dbt_valid_to"),
    )
    return initial.unionByName(later_versions)


def replay_days(history: DataFrame, roster_state: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay the changes of some whole calendar days onto a history and a roster state.

    Returns the new history and the new roster state; see :func:`replay_changes`.
    """
    added, new_state = replay_changes(history, roster_state, changes)
    ended = added.select(F.col(KEY), F.col("dbt_scd_id"))
    return history.select(*HISTORY_COLUMNS).join(ended, [KEY, "dbt_scd_id"], "left_anti").unionByName(added), new_state


def replay_changes(history: DataFrame, roster_state: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What replaying the changes of some whole calendar days adds to a log of versions, and the new roster state.

    ``roster_state`` is the clean roster after the days already replayed
    (attributes and updated_at as the last applied day left them), so a long feed can be
    replayed in chunks of days with history and state persisted in between; replaying a chunk
    again on its own output changes nothing.
    """
    state = roster_state.select(*ROSTER_COLUMNS).alias("b")
    day_rows = usable_changes(changes).groupBy(KEY, F.to_date("updated_at").alias("_day")).agg(
        *[_last_set(a).alias(f"_day_{a}") for a in ATTRIBUTES],
        F.max("updated_at").alias("_day_ts"),
    )
    running = Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = day_rows.select(
        KEY, "_day", "_day_ts",
        *[F.last(f"_day_{a}", ignorenulls=True).over(running).alias(f"_cur_{a}") for a in ATTRIBUTES],
    ).alias("d")
    open_ = history.where(F.col("dbt_valid_to").isNull()).select(
        F.col(KEY).alias("_open_key"), F.col("dbt_updated_at").alias("_u_open")
    ).alias("o")
    j = carried.join(state, F.col(f"d.{KEY}") == F.col(f"b.{KEY}"), "inner").join(
        open_, F.col(f"d.{KEY}") == F.col("o._open_key"), "left"
    )
    day_state = j.select(
        *[
            (F.coalesce(F.col(f"d._cur_{c}"), F.col(f"b.{c}")) if c in ATTRIBUTES
             else F.col("d._day_ts") if c == "updated_at" else F.col(f"b.{c}")).alias(c)
            for c in ROSTER_COLUMNS
        ],
        F.col("d._day").alias("_day"),
        F.col("o._u_open").alias("_u_open"),
    )
    versions = day_state.where(F.col("_u_open").isNotNull() & (F.col("updated_at") > F.col("_u_open"))).select(
        *ROSTER_COLUMNS
    )
    nxt = Window.partitionBy(KEY).orderBy("updated_at")
    later_versions = versions.select(
        *ROSTER_COLUMNS,
        scd_id(KEY, "updated_at").alias("dbt_scd_id"),
        F.col("updated_at").alias("dbt_updated_at"),
        F.col("updated_at").alias("dbt_valid_from"),
        F.lead("updated_at").over(nxt).alias("dbt_valid_to"),
    )
    first_open = versions.groupBy(KEY).agg(F.min("updated_at").alias("_closed_at")).alias("f")
    closing = history.where(F.col("dbt_valid_to").isNull()).alias("h").join(
        first_open, F.col(f"h.{KEY}") == F.col(f"f.{KEY}")
    ).select(
        *[F.col(f"h.{c}").alias(c) for c in HISTORY_COLUMNS if c != "dbt_valid_to"],
        F.col("f._closed_at").alias("dbt_valid_to"),
    )
    others = [c for c in ROSTER_COLUMNS if c != KEY]
    last = day_state.groupBy(KEY).agg(F.max_by(F.struct(*others), "_day").alias("_last")).alias("l")
    new_state = state.join(last, F.col(f"b.{KEY}") == F.col(f"l.{KEY}"), "left").select(
        *[
            (F.col(f"b.{c}") if c == KEY or c not in ATTRIBUTES + ["updated_at"]
             else F.when(F.col("l._last").isNotNull(), F.col(f"l._last.{c}")).otherwise(F.col(f"b.{c}"))).alias(c)
            for c in ROSTER_COLUMNS
        ]
    )
    return closing.unionByName(later_versions), new_state


def roster_as_of(history: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Versions valid at ``instant``: valid_from <= instant < valid_to (or open)."""
    t = F.lit(instant if isinstance(instant, dt.datetime) else dt.datetime.fromisoformat(instant)).cast(
        T.TimestampNTZType()
    )
    vf, vt = F.col("dbt_valid_from"), F.col("dbt_valid_to")
    return history.where(vf.isNotNull() & (vf <= t) & (vt.isNull() | (vt > t))).select(
        KEY, "specialty", "region_id", "active_flag", "dbt_valid_from"
    )


def history_checks(history: DataFrame) -> DataFrame:
    """Six integrity checks on a history: (check_name, failures, status).

    Overlaps are found without pairing versions: per provider, versions are
    ordered by start, and one overlaps an earlier one exactly when it starts
    before the greatest end seen so far (an open end counts as unbounded).
    """
    far = F.lit(dt.datetime(9999, 12, 31)).cast(T.TimestampNTZType())
    dup_ids = history.where(F.col("dbt_scd_id").isNotNull()).groupBy("dbt_scd_id").count().where(
        F.col("count") > 1
    ).agg(F.count(F.lit(1)).alias("f")).select(F.lit("unique_scd_id").alias("check_name"), "f")
    nulls = history.agg(
        F.count_if(F.col(KEY).isNull()).alias("a"),
        F.count_if(F.col("dbt_valid_from").isNull()).alias("b"),
        F.count_if(F.col("dbt_scd_id").isNull()).alias("c"),
    ).select(F.stack(F.lit(3), F.lit("not_null_provider_id"), "a", F.lit("not_null_valid_from"), "b",
                     F.lit("not_null_scd_id"), "c").alias("check_name", "f"))
    open_many = history.where(F.col("dbt_valid_to").isNull()).groupBy(KEY).count().where(
        F.col("count") > 1
    ).agg(F.count(F.lit(1)).alias("f")).select(F.lit("one_open_version").alias("check_name"), "f")
    spans = history.where(
        F.col("dbt_valid_from").isNotNull()
        & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_to") > F.col("dbt_valid_from")))
    ).select(KEY, "dbt_valid_from", F.coalesce("dbt_valid_to", far).alias("_end"))
    w = Window.partitionBy(KEY).orderBy("dbt_valid_from", "_end").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = spans.withColumn("_prev_end", F.max("_end").over(w)).where(
        F.col("_prev_end") > F.col("dbt_valid_from")
    ).select(KEY).distinct().agg(F.count(F.lit(1)).alias("f")).select(
        F.lit("no_overlap").alias("check_name"), "f"
    )
    out = dup_ids.unionByName(nulls).unionByName(open_many).unionByName(overlaps)
    return out.select(
        "check_name",
        F.col("f").cast(T.LongType()).alias("failures"),
        F.when(F.col("f") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def region_at_visit_time(claims: DataFrame, visits: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue per provider home region as of each visit date, from roster history.

    Versions are resolved once per distinct (provider, visit date) pair --
    a set bounded by providers x days -- with an interval condition on the
    provider key, and the result is joined back to the claim rows by an
    equi-join on both columns.  A provider with a large share of visits is
    thus spread over its visit dates instead of meeting every version in
    one task.  ``visit_count`` counts the visit ids on the claims, those
    without a visit included.
    """
    c = claims.select("visit_id", "billed_amount", "paid_amount").alias("c")
    v = visits.select("visit_id", KEY, "visit_date").alias("v")
    cv = c.join(v, F.col("c.visit_id") == F.col("v.visit_id"), "left").select(
        F.col("c.visit_id").alias("visit_id"), F.col(f"v.{KEY}").alias(KEY),
        F.col("v.visit_date").alias("visit_date"), "c.billed_amount", "c.paid_amount",
    )
    pairs = visits.where(F.col(KEY).isNotNull() & as_date("visit_date").isNotNull()).select(KEY, "visit_date").distinct()
    pairs = pairs.withColumn("_instant", as_date("visit_date").cast(T.TimestampNTZType())).alias("k")
    h = history.where(F.col("dbt_valid_from").isNotNull()).select(
        KEY, "region_id", "dbt_valid_from", "dbt_valid_to"
    ).alias("h")
    resolved = pairs.join(
        h,
        (F.col(f"k.{KEY}") == F.col(f"h.{KEY}"))
        & (F.col("h.dbt_valid_from") <= F.col("k._instant"))
        & (F.col("h.dbt_valid_to").isNull() | (F.col("k._instant") < F.col("h.dbt_valid_to"))),
        "inner",
    ).select(F.col(f"k.{KEY}").alias(KEY), F.col("k.visit_date").alias("visit_date"),
             F.col("h.region_id").alias("region_id")).alias("r")
    x = cv.alias("x")
    joined = x.join(
        resolved,
        (F.col(f"x.{KEY}") == F.col(f"r.{KEY}")) & (F.col("x.visit_date") == F.col("r.visit_date")),
        "left",
    )
    g = joined.groupBy(F.col("r.region_id").alias("region_id")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct(F.col("x.visit_id")).alias("visit_count"),
        money_sum(F.col("x.billed_amount")).alias("_billed"),
        money_sum(F.col("x.paid_amount")).alias("_paid"),
    )
    return g.select("region_id", "claim_count", "visit_count",
                    from_cents("_billed").alias("total_billed"), from_cents("_paid").alias("total_paid"))


def classify_changes(changes: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per distinct change_seq with ``accepted`` and the first failing ``reason``.

    Reasons, in order: unknown_provider (no provider row with that exact
    id), missing_updated_at, no_change (no attribute set).
    """
    known = providers.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("_known", F.lit(True))
    c = changes.dropDuplicates(["change_seq"]).alias("c")
    j = c.join(known.alias("k"), F.col(f"c.{KEY}") == F.col(f"k.{KEY}"), "left")
    reason = (
        F.when(F.col("k._known").isNull(), F.lit("unknown_provider"))
        .when(F.col("c.updated_at").isNull(), F.lit("missing_updated_at"))
        .when(F.col("c.specialty").isNull() & F.col("c.region_id").isNull() & F.col("c.active_flag").isNull(),
              F.lit("no_change"))
    )
    return j.select(
        *[F.col(f"c.{n}").alias(n) for n in changes.columns],
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )
