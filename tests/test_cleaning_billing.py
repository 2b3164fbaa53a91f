"""Cleaned tables and billing reports on a few rows, against results worked out by hand.

All ids, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from clinilake.operators import billing, cleaning, patients
from clinilake.plans import runs
from clinilake.schemas import INSURANCE_CLAIMS, PATIENT_VISITS, PROVIDERS, ROSTER_CHANGES, ROSTER_DELIVERIES
from tests.compare import assert_same_bag, rows_of_spark


def _claim(claim, visit, billed, paid, date, payer="Aetna", status="Paid", allowed=None, discount=0.0):
    return (claim, visit, payer, billed, billed if allowed is None else allowed, paid, discount, status, date)


def _visit(visit, created, date="2025-01-10", status="Completed", kind="Follow-Up", code="D1", region="A"):
    return (visit, "PT1", "P1", region, date, kind, code, status, created)


def test_claims_count_once_with_standard_labels(spark):
    labels = [("blue cross-blueshield", " PENDING"), ("Acme", "Appealed"), (None, None), ("UNITED Healthcare", "partially-paid")]
    rows = [_claim(f"C{i}", None, -5.0, None, None, *pair) for i, pair in enumerate(labels)]
    clean = cleaning.clean_insurance_claims(spark.createDataFrame(rows * 2, INSURANCE_CLAIMS))
    assert {r.claim_id: (r.payer_name, r.claim_status) for r in clean.collect()} == {
        "C0": ("BlueCross BlueShield", "Pending"), "C1": ("Acme", "Appealed"), "C2": (None, None), "C3": ("UnitedHealthcare", "Partially Paid")}
    assert clean.count() == 4 and clean.columns == INSURANCE_CLAIMS.names
    assert_same_bag(rows_of_spark(cleaning.clean_insurance_claims(clean)), rows_of_spark(clean))


def test_the_latest_export_of_a_visit_is_taken_whole(spark):
    rows = [
        _visit("V1", "2025-01-09", status="no show", code=" d2 "), _visit("V1", None, status="Completed"), _visit("V1", "", status="Completed"),
        _visit("V2", "2025-01-09", status="Cancelled", region="B"), _visit("V2", "2025-01-09", status="Cancelled", region=None),
        _visit("V3", None, kind="tele-health", code=None), _visit(None, "2025-01-09"),
    ]
    clean = cleaning.clean_patient_visits(spark.createDataFrame(rows, PATIENT_VISITS))
    assert_same_bag(rows_of_spark(clean), [
        _visit("V1", "2025-01-09", status="No-Show", code="D2"), _visit("V2", "2025-01-09", status="Cancelled", region="B"),
        _visit("V3", None, kind="Telehealth", code=None)])


def test_the_most_frequent_spelling_is_proposed(spark):
    names = ["Cardiology", "Cardiology ", "cardiology", "urology", "Urology", " Urology", None]
    rows = [(f"P{i}", None, name, None, None, None, None) for i, name in enumerate(names)]
    assert_same_bag(rows_of_spark(cleaning.provider_specialty_cleanup(spark.createDataFrame(rows, PROVIDERS))), [
        ("P0", "Cardiology", "Cardiology", 3, False), ("P1", "Cardiology ", "Cardiology", 3, True), ("P2", "cardiology", "Cardiology", 3, True),
        ("P3", "urology", "Urology", 2, True), ("P4", "Urology", "Urology", 2, False), ("P5", " Urology", " Urology", 1, False),
        ("P6", None, None, 0, False)])


def test_no_original_is_cancelled_twice(spark):
    claims = [_claim("C1", "V1", 10.1, 5.0, "2025-01-02"), _claim("C2", "V1", 10.1, 5.0, None), _claim("C3", "V1", 10.1, 4.0, "2025-01-01"),
              _claim("C4", None, 7.0, 0.0, "2025-01-01"), _claim("C5", "V2", 8.0, None, "2025-01-01")]
    reversals = [_claim("R3", "V1", -10.1, -5.0, None), _claim("R1", "V1", -10.1, -5.0, "2025-02-01"), _claim("R2", "V1", -10.1, -5.0, "2025-02-01"),
                 _claim("R4", None, -7.0, 0.0, "2025-02-01"), _claim("R5", "V2", -8.0, None, "2025-02-01"), _claim("R6", "V2", -8.0, 1.0, "2025-02-01")]
    pairs = billing.claim_reversal_pairs(spark.createDataFrame(claims * 2, INSURANCE_CLAIMS), spark.createDataFrame(reversals * 2, INSURANCE_CLAIMS))
    assert_same_bag(rows_of_spark(pairs), [
        ("R1", "C1", "V1", "2025-02-01", "2025-01-02", -10.1, -5.0), ("R2", "C2", "V1", "2025-02-01", None, -10.1, -5.0),
        ("R3", None, "V1", None, None, -10.1, -5.0), ("R4", None, None, "2025-02-01", None, -7.0, 0.0)])


def test_run_off_fills_months_without_claims(spark):
    visits = [_visit("V1", None, "2025-01-31"), _visit("V2", None, "2025-03-01"), _visit("V3", None, None), _visit("V4", None, "2025-04-02")]
    claims = [_claim("C1", "V1", 10.0, None, "2025-02-01"), _claim("C2", "V1", 5.5, 1.1, "2024-12-01"), _claim("C3", "V2", None, 2.0, "2025-03-31"),
              _claim("C4", "V2", 1.0, 1.0, "2025-04-01"), _claim("C5", "V3", 1.0, 1.0, "2025-03-01"), _claim("C6", "V9", 1.0, 1.0, "2025-03-01")]
    triangle = billing.claims_run_off_triangle(
        spark.createDataFrame(claims, INSURANCE_CLAIMS), spark.createDataFrame(visits, PATIENT_VISITS), dt.date(2025, 3, 31))
    january, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert_same_bag(rows_of_spark(triangle), [(january, 0, 1, 5.5, 1.1), (january, 1, 2, 15.5, 1.1), (january, 2, 2, 15.5, 1.1), (march, 0, 1, 0.0, 2.0)])


def test_young_months_grow_as_old_ones_did(spark):
    january, february, march, april = (dt.date(2025, month, 1) for month in range(1, 5))
    cells = [(january, 0, 0.0), (january, 1, 100.0), (january, 2, 150.0), (january, 3, 120.0), (february, 0, 0.0), (february, 1, 100.0), (february, 2, 100.0),
             (march, 0, 5.0), (march, 1, 10.01), (april, 0, 2.0)]
    accrual = billing.month_end_accrual(spark.createDataFrame(cells, "visit_month date, months_elapsed int, total_paid double"))
    first, second, third = 210.01 / 5, 250 / 200, 120 / 150
    rows = {r.visit_month: r for r in accrual.collect()}
    growth = {january: 1.0, february: third, march: second * third, april: first * second * third}
    assert {month: round(r.growth, 9) for month, r in rows.items()} == {month: round(value, 9) for month, value in growth.items()}
    assert [(rows[m].months_elapsed, rows[m].paid_to_date, rows[m].expected_paid, rows[m].accrual) for m in growth] == [
        (3, 120.0, 120.0, 0.0), (2, 100.0, 80.0, -20.0), (1, 10.01, 10.01, 0.0), (0, 2.0, 84.0, 82.0)]


def test_a_visit_stands_as_its_most_settled_claim(spark):
    visits = [_visit(f"V{i}", None, status="Cancelled" if i == 6 else "Completed") for i in range(1, 8)]
    claims = [
        _claim("C1", "V1", 10.0, 4.0, None, status="Partially Paid", allowed=8.0), _claim("C2", "V1", 10.0, 0.0, None, status="Denied", allowed=9.0),
        _claim("C3", "V2", 10.0, 10.0, None, allowed=10.0), _claim("R3", "V2", -10.0, -10.0, None, allowed=-10.0),
        _claim("C4", "V3", 10.0, 12.0, None, allowed=10.0), _claim("C5", "V4", None, None, None, status="Appealed", allowed=3.0),
        _claim("C6", "V4", 1.0, None, None, status=None, allowed=7.5), _claim("C7", None, 1.0, 1.0, None),
        ("C8", "V7", "Aetna", 5.0, None, 1.0, 0.0, "Pending", None),
    ]
    pairs = spark.createDataFrame([("R3", "C3"), ("R9", None)], "reversal_claim_id string, original_claim_id string")
    outcomes = billing.visit_billing_outcomes(spark.createDataFrame(visits, PATIENT_VISITS), spark.createDataFrame(claims, INSURANCE_CLAIMS), pairs)
    assert_same_bag(rows_of_spark(outcomes), [
        ("V1", "Completed", 2, "Partially Paid", 4.0, 8.0, 4.0), ("V2", "Completed", 0, "Unbilled", 0.0, None, None),
        ("V3", "Completed", 1, "Paid", 12.0, 10.0, 0.0), ("V4", "Completed", 2, "Other", 0.0, 7.5, 7.5), ("V5", "Completed", 0, "Unbilled", 0.0, None, None),
        ("V6", "Cancelled", 0, "Nothing to bill", 0.0, None, None), ("V7", "Completed", 1, "Pending", 1.0, None, None)])


def test_patients_count_once_a_month_after_their_first_visit(spark):
    seen = [("A", "2024-12-31"), ("A", "2025-02-01"), ("A", "2025-02-28"), ("B", "2024-12-01"), ("C", "2025-02-03"), ("C", "2025-03-01"), (None, "2025-01-01"), ("D", None)]
    rows = [(f"V{i}", patient, "P1", "A", date, None, None, "Completed", None) for i, (patient, date) in enumerate(seen)]
    rows.append(("V99", "B", "P1", "A", "2025-01-05", None, None, "No-Show", None))
    retention = patients.patient_retention(spark.createDataFrame(rows, PATIENT_VISITS), dt.date(2025, 2, 28))
    december, february = dt.date(2024, 12, 1), dt.date(2025, 2, 1)
    assert_same_bag(rows_of_spark(retention), [(december, 0, 2, 2, 1.0), (december, 1, 2, 0, 0.0), (december, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0)])


def test_repeated_claims_overstate_revenue(spark):
    reported = spark.createDataFrame([("A", 10.0, 1.0), ("A", 10.0, 1.0), (None, 5.0, None)], "region_id string, paid_amount double, discount_amount double")
    claims = spark.createDataFrame([_claim("C1", "V1", 20.0, 10.0, None, discount=1.0), _claim("C2", None, 5.0, 5.0, None, discount=None),
                                    _claim("C3", "V2", 5.0, 1.0, None)], INSURANCE_CLAIMS)
    visits = spark.createDataFrame([_visit("V1", None), _visit("V2", None, region="B")], PATIENT_VISITS)
    assert_same_bag(rows_of_spark(billing.revenue_restatement(reported, claims, visits)), [
        ("A", 20.0, 10.0, 216.8, 108.4, 108.4), ("B", None, 1.0, None, 10.94, None), (None, 5.0, 5.0, None, None, None)])


def test_rates_are_compared_without_touching_the_other_target(spark, sf0001, scratch):
    rows = runs.dev_prod_revenue_comparison(spark, sf0001, root=scratch).collect()
    assert rows and all(r.difference is None or abs(r.difference - 0.56 * r.total_paid) < 0.011 for r in rows)
    same = runs.dev_prod_revenue_comparison(spark, sf0001, root=scratch, trial_rate=runs.EXCHANGE_RATE_TO_LOCAL)
    assert {r.difference for r in same.collect()} <= {0.0, None}
    prod = runs.Warehouse(spark, scratch, "prod").read("gold", "gold_region_revenue")
    assert sorted(r.total_paid or 0 for r in prod.collect()) == sorted(r.total_paid or 0 for r in rows)


def test_marts_go_to_their_own_database(spark, sf0001, scratch):
    rows = runs.reporting_database_build(spark, sf0001, root=scratch).collect()
    assert len(rows) == 13 and all(r.row_count > 0 for r in rows)
    assert {(r.schema_name, r.database_name, r.kind) for r in rows} == {("bronze", "prod", "table"), ("silver", "prod", "view"), ("gold", "reporting", "table")}
    assert not runs.Warehouse(spark, scratch, "prod").exists("gold", "gold_region_revenue")


def test_history_goes_on_with_each_delivery(spark, tmp_path):
    day = lambda month, date=1: dt.datetime(2025, month, date)
    rows = [("P1", "N", "X", None, "A", "2020-01-01", True), ("P2", "N", "X", None, "A", "2020-01-01", True), ("P2", "N", "Y", None, "A", "2020-01-01", True)]
    spark.createDataFrame(rows, PROVIDERS).write.parquet(f"{tmp_path}/in/providers.parquet")
    changes = spark.createDataFrame([(1, "P1", "June", None, None, day(6)), (2, "P1", "January", None, None, day(1)), (3, "P1", None, "B", None, day(8)),
                                     (4, "P1", "lost", None, None, day(9)), (5, "P2", "Z", None, None, day(5))], ROSTER_CHANGES)
    files = [(1, day(7)), (2, day(8)), (3, day(9)), (5, day(9))]

    def carried_on(known):
        run = runs.target_run(spark, f"{tmp_path}/in", "deliveries", f"{tmp_path}/out", run_id="feed")
        found = run.follow_deliveries(changes, spark.createDataFrame(known, ROSTER_DELIVERIES))
        assert {r.provider_id for r in run.wh.read("quarantine", "provider_roster_source").collect()} == {"P2"}
        return sorted((r.dbt_valid_from, r.specialty, r.region_id, r.dbt_valid_to) for r in found.collect())

    first = dt.datetime(2020, 1, 1)
    assert carried_on(files[:2]) == [(first, "X", "A", day(6)), (day(6), "June", "A", None)]
    complete = [(first, "X", "A", day(6)), (day(6), "June", "A", day(8)), (day(8), "June", "B", None)]
    assert carried_on(files) == complete == carried_on(files)
