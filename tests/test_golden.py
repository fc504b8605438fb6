"""Hand-computed cases on small invented tables.

All names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxledger.operators import claims as C
from rxledger.operators import infusions as I
from rxledger.operators import revenue as R
from rxledger.operators import unfilled as U
from rxledger.params import ReportParams, Window, window_for
from rxledger.sources.tables import RAW_CLAIMS, RAW_LEDGER, PRIORITY_RULES

AS_OF = dt.date(2025, 6, 30)
P = ReportParams(as_of=AS_OF)

# row, created_on, rx, patient, drug, prescriber, rep, inventory, paid, wac price, wac value, program value,
# priority, message
CLAIMS = [
    (1, "01-15-2025", "R1", "Pat One", "alphazol 10mg", "Quill, Ana", "Rep A", "340B", "$1,000.00", "1200", "1200",
     "400", None, None),
    (2, "02-10-2025", "R2", "Pat Two", "betamab", "Oakes, Ben", "Rep B", "Rx", "250", "300", "300", "0", None, None),
    (3, "05-31-2025", "R3", "Pat One", "ALPHAZOL 10MG", "Quill, Ana", "Rep A", "340B", "0", "500", "1500", "100",
     "New Fill", None),
    (4, "05-30-2025", "R4", "Pat One", "alphazol 10mg", "Quill, Ana", "Rep A", "340B", "0", "700", "700", "100",
     "PA Denied", None),
    (5, "06-20-2025", "R5", "Pat Three", None, "Oakes, Ben", None, "Rx", "tbd", "90", "180", "0", "New Fill",
     "m/i pharmacy number"),
    (6, "06-21-2025", "R6", "Pat Two", "betamab", "Oakes, Ben", "Rep B", "340B", "-50", "300", "300", "20", None, None),
    (7, "12-31-2024", "R7", "Pat Two", "betamab", "Oakes, Ben", "Rep B", "340B", "999", "300", "300", "20", None, None),
    (8, "not a date", "R8", "Pat Two", "betamab", "Oakes, Ben", "Rep B", "340B", "999", "300", "300", "20", None, None),
    (9, "06-25-2025", None, "Pat Four", "betamab", None, "Rep B", "340B", "100", "300", "300", "30", None, None),
]


def raw_claims(spark, rows=CLAIMS, copies: int = 1):
    out = []
    for _ in range(copies):
        for (seq, created, rx, patient, drug, prescriber, rep, inv, paid, wp, wv, pv, prio, msg) in rows:
            rec = {f.name: None for f in RAW_CLAIMS.fields}
            rec.update(feed_file="golden.csv", feed_row=seq, extracted_at=dt.datetime(2025, 6, 30, 2, 0),
                       created_on=created, rx_number=rx, patient_full_name=patient, dispensed_drug=drug,
                       prescriber_full_name=prescriber, marketer_name=rep, inventory_group=inv,
                       total_price_paid=paid, wac_price=wp, wac_value=wv, program_value=pv, rx_priority=prio,
                       primary_claim_message=msg)
            out.append(tuple(rec[f.name] for f in RAW_CLAIMS.fields))
    return spark.createDataFrame(out, RAW_CLAIMS)


@pytest.fixture(scope="module")
def prepared(spark):
    return C.prepare_claims(raw_claims(spark)).cache()


@pytest.fixture(scope="module")
def windowed(prepared):
    return C.claims_in_window(prepared, P).cache()


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([("New Fill", "actionable", None), ("PA Denied", "likely lost", "Close it out.")],
                                 PRIORITY_RULES)


def test_prepare_drops_bad_and_early_dates(prepared):
    rows = {r.feed_row: r for r in prepared.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 9]
    assert {r.drug for r in rows.values()} == {"Alphazol 10Mg", "Betamab", "Unknown"}
    assert rows[5].rep == "Unknown" and rows[5].paid == 0
    assert rows[3].potential_raw == Decimal("500") and rows[1].potential_raw == 0


def test_redelivered_lines_count_once(spark):
    assert C.prepare_claims(raw_claims(spark, copies=2)).count() == 7


def test_quarantine_reasons(spark):
    got = {r.feed_row: r.reason for r in C.quarantine_claims(raw_claims(spark)).collect()}
    assert got == {7: "before_floor", 8: "bad_date"}


def test_recoverable_and_lost(windowed):
    rows = {r.feed_row: r for r in windowed.collect()}
    assert {k for k, r in rows.items() if r.recoverable > 0} == {3, 5}
    assert rows[3].recoverable == Decimal("500") and rows[5].recoverable == Decimal("90")
    assert {k: r.lost for k, r in rows.items() if r.lost > 0} == {4: Decimal("700")}


def test_revenue_kpis(windowed):
    k = R.revenue_kpis(windowed, P).first()
    assert (k.actual_program, k.potential_program, k.lost_value) == (Decimal("1050"), Decimal("1550"), Decimal("700"))
    assert (k.scripts, k.rows, k.filled, k.unfilled, k.lost_count) == (7, 7, 3, 4, 1)
    assert k.fill_rate == pytest.approx(300 / 7) and k.per_script == pytest.approx(150)


def test_rep_scorecard(windowed):
    got = {r.rep: (r.scripts, r.filled, r.unfilled, r.revenue, r.recoverable)
           for r in R.rep_scorecard(windowed).collect()}
    assert got == {"Rep A": (3, 1, 2, Decimal("1000"), Decimal("500")),
                   "Rep B": (2, 2, 0, Decimal("300"), Decimal("0")),
                   "Unknown": (1, 0, 1, Decimal("0"), Decimal("90"))}


def test_revenue_by_prescriber(windowed):
    got = [(r.prescriber, r.total) for r in R.revenue_by_prescriber(windowed).collect()]
    assert got == [("Quill, Ana", Decimal("1500")), ("Oakes, Ben", Decimal("290"))]


def test_monthly_financials_with_total(windowed):
    got = [(r.month, r.paid_total, r.program_cost, r.spread, r.unfilled_wac)
           for r in R.monthly_financials(windowed).collect()]
    d = Decimal
    assert got == [("2025-01", d(1000), d(400), d(600), d(0)), ("2025-02", d(250), d(0), d(250), d(0)),
                   ("2025-05", d(0), d(0), d(0), d(2200)), ("2025-06", d(100), d(30), d(70), d(180)),
                   ("TOTAL", d(1350), d(430), d(920), d(2380))]
    fin = R.financial_kpis(windowed).first()
    assert (fin.cash, fin.program_cost, fin.spread, fin.unfilled_wac) == (d(1350), d(430), d(920), d(2380))


def test_monthly_financials_of_no_rows_is_empty(windowed):
    assert R.monthly_financials(windowed.limit(0)).count() == 0


def test_open_unfilled_and_triage(prepared, rules):
    triaged = {r.feed_row: r for r in U.triage_unfilled(U.open_unfilled(prepared, P), rules).collect()}
    assert sorted(triaged) == [3, 5]
    assert (triaged[3].days_open, triaged[3].bucket) == (30, "actionable")
    assert (triaged[5].days_open, triaged[5].bucket) == (10, "transfer-out")


def test_days_open_floors_partial_days(spark, rules):
    rows = [(1, "06-29-2025 10:00", "R1", "Pat", "d", "Quill, Ana", "Rep", "Rx", "0", "5", "5", "0", None, None),
            (2, "06-30-2025 09:00", "R2", "Pat", "d", "Quill, Ana", "Rep", "Rx", "0", "5", "5", "0", None, None)]
    got = {r.feed_row: r.days_open for r in U.open_unfilled(C.prepare_claims(raw_claims(spark, rows)), P).collect()}
    assert got == {1: 0, 2: -1}


def test_days_open_ignores_clock_changes(spark):
    rows = [(1, "03-01-2025 00:00", "R1", "Pat", "d", "Quill, Ana", "Rep", "Rx", "0", "5", "5", "0", None, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks went forward on 9 March
    try:
        spring = ReportParams(as_of=dt.date(2025, 3, 20))
        assert U.open_unfilled(C.prepare_claims(raw_claims(spark, rows)), spring).first().days_open == 19
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dedup_unfilled_keeps_highest_wac(prepared):
    assert sorted(r.feed_row for r in U.dedup_unfilled(prepared).collect()) == [3, 5]
    kept = sorted(r.feed_row for r in U.deduplicated_claims(prepared).collect())
    assert kept == [1, 2, 3, 5, 9]


def test_dedup_ties_and_null_keys(spark):
    rows = [(1, "05-01-2025", "R1", None, "d", "X", "Rep", "Rx", "0", "5", "10", "0", None, None),
            (2, "05-02-2025", "R2", None, "d", "X", "Rep", "Rx", "0", "5", "10", "0", None, None),
            (3, "05-03-2025", "R3", None, None, "X", "Rep", "Rx", "0", "5", "7", "0", None, None)]
    got = sorted(r.feed_row for r in U.dedup_unfilled(C.prepare_claims(raw_claims(spark, rows))).collect())
    assert got == [1, 3]


def test_at_risk_pa_group(spark):
    kept = spark.createDataFrame(
        [(p, Decimal(1)) for p in ("PA Under Review", "MDO Initiate PA", "Sent NJ PAAD Application", "Transfer")],
        "priority string, wac_value decimal(18,4)")
    k = U.at_risk_kpis(kept).first()
    assert (k.scripts, k.pa_scripts, k.transfer_scripts) == (4, 2, 1)


def test_window_presets():
    assert window_for(dt.date(2025, 5, 31), "3m").start == dt.date(2025, 2, 28)
    assert window_for(dt.date(2026, 6, 30), "12m").start == dt.date(2025, 6, 30)
    assert window_for(dt.date(2026, 6, 30), "7d").start == dt.date(2026, 6, 23)


# Ledger rows: patient, service date, paid date, reimbursement, infusions.
LEDGER = [
    ("P1", "4/10/2025", None, "$30,000", "1"),
    ("P2", "5/12/2025-5/28/2025", None, "0", "2"),
    ("P3", "6/1/2025 6/15 6/29", None, "40000", "1"),
    ("P4", "pending", dt.datetime(2025, 6, 29), "0", "1"),
    (None, "Total", None, "70000", "5"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [("book.xlsx", i + 2, p, s, pd, r, n, None) for i, (p, s, pd, r, n) in enumerate(LEDGER)]
    return I.prepare_infusions(spark.createDataFrame(rows, RAW_LEDGER))


def test_ledger_daily_and_running(ledger):
    run = I.running_totals(I.daily_infusions(ledger))
    got = [(r.service_day, r.paid, r.infusions, r.running_cash) for r in run.collect()]
    d = Decimal
    assert got == [(dt.date(2025, 4, 10), d(30000), d(1), d(30000)), (dt.date(2025, 5, 28), d(0), d(2), d(30000)),
                   (dt.date(2025, 6, 29), d(40000), d(2), d(70000))]


def test_ledger_window_figures(ledger):
    params = ReportParams(as_of=AS_OF, custom=Window(dt.date(2025, 5, 1), dt.date(2025, 6, 30)))
    daily = I.daily_infusions(ledger)
    k = I.infusion_kpis(I.in_window(daily, params)).first()
    assert (k.cash, k.unpaid, k.projected, k.infusions) == (Decimal(40000), Decimal(2), Decimal(115000), Decimal(4))
    assert k.per_paid_infusion == pytest.approx(20000)
    running = I.in_window(I.running_totals(daily), params)
    curve = {r.service_day: r.curve for r in I.infusion_projection(running).collect()}
    assert curve == {dt.date(2025, 5, 28): Decimal(145000), dt.date(2025, 6, 29): None}
    monthly = [(r.month, r.monthly_cash, r.paid_sum) for r in I.infusion_monthly_cash(running).collect()]
    assert monthly == [("2025-05", Decimal(30000), Decimal(0)), ("2025-06", Decimal(40000), Decimal(40000))]


def test_subtotal_rows_are_dropped(ledger):
    assert ledger.filter(F.col("patient").isNull()).count() == 0 and ledger.count() == 4


def test_window_chart_revenue_and_rep_filter(prepared):
    rows = {r.feed_row: r for r in C.claims_in_window(prepared, P, chart_revenue=True, rep="Rep A").collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[3].chart_revenue == Decimal("500") and rows[1].chart_revenue == Decimal("1000")
    assert C.claims_in_window(prepared, P, rep="All").count() == 7
