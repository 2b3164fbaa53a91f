"""Roster history: snapshot rules, the replay against a day-by-day brute force, checks."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections import Counter, defaultdict

import pytest

from clinilake.operators import history
from clinilake.schemas import HISTORY_COLUMNS, PROVIDERS, ROSTER_CHANGES, ROSTER_COLUMNS

JAN1 = dt.datetime(2020, 1, 1)


def _providers(spark, rows):
    return history.backfill_updated_at(spark.createDataFrame(rows, PROVIDERS))


def _p(pid, specialty="S", region="G1", hire="2020-01-01", active=True):
    return (pid, f"name-{pid}", specialty, "1000000000", region, hire, active)


def test_backfill_adds_midnight_timestamp_once(spark):
    df = _providers(spark, [_p("D1"), _p("D2", hire=None)])
    rows = {r.provider_id: r.updated_at for r in df.collect()}
    assert rows == {"D1": JAN1, "D2": None}
    assert df.columns == ROSTER_COLUMNS
    again = history.backfill_updated_at(df)
    assert again.collect() == df.collect()


def test_version_id_is_md5_of_key_and_timestamp_text(spark):
    ts = dt.datetime(2025, 6, 1, 10, 0, 0, 120000)
    df = spark.createDataFrame([("P1", ts), ("P2", None)], "provider_id string, updated_at timestamp_ntz")
    got = {r.provider_id: r.v for r in df.select("provider_id", history.scd_id("provider_id", "updated_at").alias("v")).collect()}
    assert got["P1"] == hashlib.md5(b"P1|2025-06-01 10:00:00.12").hexdigest()
    assert got["P2"] == hashlib.md5(b"P2|").hexdigest()


def _source(spark, rows):
    return spark.createDataFrame(rows, ",".join(
        ["provider_id string", "provider_name string", "specialty string", "npi_number string", "region_id string",
         "hire_date string", "active_flag boolean", "updated_at timestamp_ntz"]))


def test_merge_follows_the_timestamp_rule(spark):
    base = [_p(f"D{i}") + (JAN1,) for i in range(1, 6)]
    initial = history.scd2_initial(_source(spark, base))
    assert initial.count() == 5
    later = dt.datetime(2025, 6, 1)
    changed = [
        _p("D1", specialty="New") + (later,),          # new specialty, later: new version
        _p("D2", region="G2") + (JAN1,),               # same updated_at: ignored
        _p("D3") + (dt.datetime(2024, 1, 1),),         # only updated_at moves: new version
        _p("D5", active=False) + (dt.datetime(2019, 1, 1),),  # earlier: ignored
        _p("D6") + (later,),                           # new key: inserted
    ]                                                  # D4 missing: stays open
    merged = history.scd2_merge(initial, _source(spark, changed))
    rows = merged.collect()
    assert merged.columns == HISTORY_COLUMNS
    assert len(rows) == 8
    assert sum(r.dbt_valid_to is None for r in rows) == 6
    d1 = sorted((r for r in rows if r.provider_id == "D1"), key=lambda r: r.dbt_valid_from)
    assert d1[0].dbt_valid_to == later and d1[1].specialty == "New" and d1[1].dbt_valid_to is None
    again = history.scd2_merge(merged, _source(spark, changed))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_apply_changes_takes_last_value_by_time_not_arrival(spark):
    roster = _providers(spark, [_p("D1"), _p("D1", specialty="Dup"), _p("D2")])
    t = dt.datetime
    changes = spark.createDataFrame([
        (2, "D1", "Late", None, None, t(2025, 1, 1)),       # arrives late with an earlier time
        (1, "D1", "Current", "G9", None, t(2025, 2, 1)),
        (3, "D1", None, None, False, t(2025, 1, 15)),
        (3, "D1", None, None, False, t(2025, 1, 15)),       # redelivery
        (4, "DX", "Ghost", None, None, t(2025, 3, 1)),      # unknown provider
        (5, "D2", "Never", None, None, None),               # no timestamp
    ], ROSTER_CHANGES)
    out = history.apply_roster_changes(roster, changes)
    rows = out.collect()
    assert out.columns == ROSTER_COLUMNS and len(rows) == 3
    d1 = [r for r in rows if r.provider_id == "D1"]
    assert {(r.specialty, r.region_id, r.active_flag, r.updated_at) for r in d1} == {("Current", "G9", False, t(2025, 2, 1))}
    d2 = [r for r in rows if r.provider_id == "D2"][0]
    assert (d2.specialty, d2.updated_at) == ("S", JAN1)


# -- the replay against a literal day-by-day loop ---------------------------------
def _brute_replay(roster, changes):
    counts = Counter(r["provider_id"] for r in roster)
    current = {r["provider_id"]: dict(r) for r in roster if r["provider_id"] is not None and counts[r["provider_id"]] == 1}
    versions = []

    def open_version(row):
        uid = row["updated_at"]
        text = "" if uid is None else str(uid)
        versions.append(dict(row, dbt_scd_id=hashlib.md5(f"{row['provider_id']}|{text}".encode()).hexdigest(),
                             dbt_updated_at=uid, dbt_valid_from=uid, dbt_valid_to=None))

    for row in current.values():
        open_version(row)
    seen, usable = set(), []
    for c in changes:
        key = tuple(c.values())
        if c["updated_at"] is None or key in seen:
            continue
        seen.add(key)
        usable.append(c)
    for day in sorted({c["updated_at"].date() for c in usable}):
        todays = sorted((c for c in usable if c["updated_at"].date() == day), key=lambda c: (c["updated_at"], c["change_seq"]))
        by_key = defaultdict(list)
        for c in todays:
            by_key[c["provider_id"]].append(c)
        for pid, chs in by_key.items():
            if pid not in current:
                continue
            for attr in ("specialty", "region_id", "active_flag"):
                for c in chs:
                    if c[attr] is not None:
                        current[pid][attr] = c[attr]
            current[pid]["updated_at"] = max(c["updated_at"] for c in chs)
        for pid, row in current.items():
            open_v = [v for v in versions if v["provider_id"] == pid and v["dbt_valid_to"] is None]
            if not open_v:
                open_version(row)
                continue
            o = open_v[0]
            if row["updated_at"] is not None and o["dbt_updated_at"] is not None and row["updated_at"] > o["dbt_updated_at"]:
                o["dbt_valid_to"] = row["updated_at"]
                open_version(dict(row))
    return versions


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_matches_day_by_day_loop(spark, seed):
    rnd = random.Random(seed)
    # Made-up roster: a repeated id, a NULL id, a NULL hire date, hires inside the change window.
    roster_rows = [_p(f"D{i}", hire=f"2024-01-{rnd.randint(1, 12):02d}") for i in range(1, 7)]
    roster_rows += [_p("D2", specialty="Other"), _p(None), _p("D7", hire=None)]
    base = dt.datetime(2024, 1, 1)
    change_rows = []
    for seq in range(1, 70):
        pid = rnd.choice(["D1", "D2", "D3", "D4", "D5", "D6", "D7", "DX"])
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(days=rnd.randint(0, 14), seconds=rnd.choice([0, 3600, 7200]))
        attrs = [rnd.choice([None, "A", "B", "C"]), rnd.choice([None, "G1", "G2"]), rnd.choice([None, True, False])]
        change_rows.append((seq, pid, *attrs, ts))
        if rnd.random() < 0.1:
            change_rows.append((seq, pid, *attrs, ts))
    roster = _providers(spark, roster_rows)
    changes = spark.createDataFrame(change_rows, ROSTER_CHANGES)
    clean, quarantined = history.split_snapshot_source(roster)
    assert {r.provider_id for r in quarantined.collect()} == {"D2", None}
    got = history.replay_roster_changes(clean, changes)
    expected = _brute_replay([r.asDict() for r in roster.collect()], [r.asDict() for r in changes.collect()])
    assert sorted(map(tuple, got.select(*HISTORY_COLUMNS).collect()), key=str) == sorted(
        (tuple(v[c] for c in HISTORY_COLUMNS) for v in expected), key=str)
    checks = {r.check_name: r.failures for r in history.history_checks(got).collect()}
    assert checks["one_open_version"] == 0 and checks["no_overlap"] == 0 and checks["unique_scd_id"] == 0


def test_as_of_is_half_open(spark):
    t = dt.datetime
    rows = [
        _p("D1") + (t(2020, 1, 1), "a", t(2020, 1, 1), t(2020, 1, 1), t(2025, 7, 1)),
        _p("D1", specialty="B") + (t(2025, 7, 1), "b", t(2025, 7, 1), t(2025, 7, 1), None),
        _p("D2") + (t(2026, 1, 1), "c", t(2026, 1, 1), t(2026, 1, 1), None),
        _p("D3") + (None, "d", None, None, None),
    ]
    h = spark.createDataFrame(rows, ", ".join(
        [f"{c} {t_}" for c, t_ in zip(HISTORY_COLUMNS, ["string"] * 6 + ["boolean"] + ["timestamp_ntz", "string"] + ["timestamp_ntz"] * 3)]))
    got = {(r.provider_id, r.specialty) for r in history.roster_as_of(h, "2025-07-01 00:00:00").collect()}
    assert got == {("D1", "B")}


def test_checks_find_planted_faults(spark):
    t = dt.datetime
    schema = ", ".join([f"{c} {t_}" for c, t_ in zip(
        HISTORY_COLUMNS, ["string"] * 6 + ["boolean"] + ["timestamp_ntz", "string"] + ["timestamp_ntz"] * 3)])
    rows = [
        _p("D1") + (t(2020, 1, 1), "x", t(2020, 1, 1), t(2020, 1, 1), t(2021, 1, 1)),
        _p("D1") + (t(2020, 6, 1), "x", t(2020, 6, 1), t(2020, 6, 1), None),   # overlaps, repeats the id
        _p("D1") + (t(2022, 1, 1), "y", t(2022, 1, 1), t(2022, 1, 1), None),   # second open version
        _p("D2") + (None, None, None, None, None),
        _p("D3") + (t(2020, 1, 1), "z", t(2020, 1, 1), t(2020, 1, 1), t(2021, 1, 1)),
        _p("D3") + (t(2021, 1, 1), "w", t(2021, 1, 1), t(2021, 1, 1), None),   # touches, no overlap
    ]
    got = {r.check_name: (r.failures, r.status) for r in history.history_checks(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "unique_scd_id": (1, "fail"),
        "not_null_provider_id": (0, "pass"),
        "not_null_valid_from": (1, "fail"),
        "not_null_scd_id": (1, "fail"),
        "one_open_version": (1, "fail"),
        "no_overlap": (1, "fail"),
    }


def test_region_at_visit_time_uses_the_version_valid_on_the_visit_date(spark):
    t = dt.datetime
    schema = ", ".join([f"{c} {t_}" for c, t_ in zip(
        HISTORY_COLUMNS, ["string"] * 6 + ["boolean"] + ["timestamp_ntz", "string"] + ["timestamp_ntz"] * 3)])
    h = spark.createDataFrame([
        _p("D1", region="G1") + (t(2020, 1, 1), "a", t(2020, 1, 1), t(2020, 1, 1), t(2025, 3, 1)),
        _p("D1", region="G2") + (t(2025, 3, 1), "b", t(2025, 3, 1), t(2025, 3, 1), None),
    ], schema)
    from clinilake.schemas import INSURANCE_CLAIMS, PATIENT_VISITS
    visits = spark.createDataFrame([
        ("V1", "PT", "D1", "G9", "2025-02-28", None, None, None, None),
        ("V2", "PT", "D1", "G9", "2025-03-01", None, None, None, None),
        ("V3", "PT", "DX", "G9", "2025-03-01", None, None, None, None),
    ], PATIENT_VISITS)
    claims = spark.createDataFrame([
        ("C1", "V1", None, 10.0, 0.0, 1.0, 0.0, None, None),
        ("C2", "V2", None, 20.0, 0.0, 2.0, 0.0, None, None),
        ("C3", "V2", None, 30.0, 0.0, 3.0, 0.0, None, None),
        ("C4", "V3", None, 40.0, 0.0, 4.0, 0.0, None, None),
        ("C5", None, None, 50.0, 0.0, 5.0, 0.0, None, None),
    ], INSURANCE_CLAIMS)
    got = {r.region_id: (r.claim_count, r.visit_count, r.total_billed, r.total_paid)
           for r in history.region_at_visit_time(claims, visits, h).collect()}
    assert got == {"G1": (1, 1, 10.0, 1.0), "G2": (2, 1, 50.0, 5.0), None: (2, 1, 90.0, 9.0)}


@pytest.mark.parametrize("seed", [4, 5])
def test_replay_in_chunks_equals_one_pass(spark, seed):
    rnd = random.Random(seed)
    # Made-up roster and feed, as in the day-by-day comparison above.
    roster_rows = [_p(f"D{i}", hire=f"2024-01-{rnd.randint(1, 12):02d}") for i in range(1, 7)] + [_p("D7", hire=None)]
    base = dt.datetime(2024, 1, 1)
    change_rows = [
        (seq, rnd.choice(["D1", "D2", "D3", "D4", "D5", "D6", "D7", "DX"]),
         rnd.choice([None, "A", "B"]), rnd.choice([None, "G1", "G2"]), rnd.choice([None, True, False]),
         base + dt.timedelta(days=rnd.randint(0, 20), seconds=rnd.choice([0, 60])))
        for seq in range(1, 60)
    ]
    clean, _ = history.split_snapshot_source(_providers(spark, roster_rows))
    changes = spark.createDataFrame(change_rows, ROSTER_CHANGES)
    expected = sorted(map(tuple, history.replay_roster_changes(clean, changes).select(*HISTORY_COLUMNS).collect()), key=str)
    from pyspark.sql import functions as F

    h, state = history.scd2_initial(clean), clean
    day = F.to_date("updated_at")
    for lo, hi in ((0, 6), (7, 7), (8, 20)):
        chunk = changes.where(day.between(base.date() + dt.timedelta(days=lo), base.date() + dt.timedelta(days=hi)))
        h, state = history.replay_days(h, state, chunk)
        h, state = spark.createDataFrame(h.collect(), h.schema), spark.createDataFrame(state.collect(), state.schema)
    assert sorted(map(tuple, h.select(*HISTORY_COLUMNS).collect()), key=str) == expected
    again, _ = history.replay_days(h, state, changes.where(day.between(base.date() + dt.timedelta(days=8),
                                                                       base.date() + dt.timedelta(days=20))))
    assert sorted(map(tuple, again.select(*HISTORY_COLUMNS).collect()), key=str) == expected
