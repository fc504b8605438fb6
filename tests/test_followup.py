"""Claim history, restatement, outreach lists and filter figures: hand-computed rows, and laws on the landed tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxledger.operators import claims as C
from rxledger.operators import history as H
from rxledger.operators import outreach as O
from rxledger.params import DEFAULTS
from rxledger.plans import claims, followup

LINE = ("feed_file string, feed_row bigint, extracted_at timestamp_ntz, claim_date timestamp_ntz, rx_number string, paid decimal(18,4), "
        "primary_claim_message string, rx_priority string, wac_price decimal(18,4), rep string, drug string, npi string")


def versions(spark):
    # Invented claims: one paid on the 30th day and corrected later, one paid at once, one never paid, one without a number.
    rows = [("a", 1, dt.datetime(2025, 5, 4), dt.datetime(2025, 5, 3), "1", 0, "refill too soon ", None),
            ("b", 1, dt.datetime(2025, 6, 2), dt.datetime(2025, 5, 3), "1", 100, None, None),
            ("c", 1, dt.datetime(2025, 6, 10), dt.datetime(2025, 5, 3), "1", 120, None, None),
            ("a", 2, dt.datetime(2025, 5, 21), dt.datetime(2025, 5, 20), "2", 50, None, "Paid"),
            ("a", 3, dt.datetime(2025, 5, 26), dt.datetime(2025, 5, 25), "3", 0, " Refill Too Soon", None),
            ("a", 4, dt.datetime(2025, 5, 26), dt.datetime(2025, 5, 25), None, 70, None, None)]
    return spark.createDataFrame([(*r[:5], Decimal(r[5]), *r[6:], Decimal(9), "R", "D", "1") for r in rows], LINE)


def test_history_is_the_same_in_any_order_of_extracts(spark):
    lines = versions(spark)
    whole = sorted(H.merge_history(None, lines).collect())
    late_first = H.merge_history(H.merge_history(None, lines.filter("feed_file != 'b'")), lines.filter("feed_file = 'b'"))
    assert sorted(late_first.collect()) == whole
    assert sorted(H.merge_history(late_first, lines).collect()) == whole
    first = [(r.version, r.valid_to, r.is_current, r.turned_paid) for r in whole if r.rx_number == "1"]
    assert first == [(1, dt.datetime(2025, 6, 2), False, False), (2, dt.datetime(2025, 6, 10), False, True), (3, None, True, False)]


def test_payer_outcomes_count_claims_that_began_unpaid(spark):
    assert [tuple(r) for r in H.payer_outcomes(versions(spark)).collect()] == [("REFILL TOO SOON", "Unknown", 2, 1, 1, 50.0, 30.0, 30.0)]


def test_restatement_reads_the_books_at_each_month_end(spark):
    got = H.cash_restatement(versions(spark), F.lit(dt.datetime(2025, 7, 5)))
    assert [tuple(r) for r in got.collect()] == [("2025-05", 0, 3, 50, 50), ("2025-05", 1, 3, 170, 120), ("2025-05", 2, 3, 170, 0)]


def test_overdue_refills_follow_the_last_paid_fill(spark):
    # Invented prescriptions: run out with an unpaid refill, not run out yet, without a usable supply, never paid.
    rows = [("1", dt.date(2026, 4, 1), 10, "30"), ("1", dt.date(2026, 5, 1), 20, "30"), ("1", dt.date(2026, 6, 2), 0, "30"),
            ("2", dt.date(2026, 6, 20), 10, "30"), ("3", dt.date(2026, 1, 1), 10, "x"), ("4", dt.date(2026, 1, 1), 0, "30"),
            ("1", dt.date(2026, 7, 3), 30, "30")]
    current = spark.createDataFrame([(rx, day, Decimal(paid), supply, "D", "R", "1") for rx, day, paid, supply in rows],
                                    "rx_number string, claim_day date, paid decimal(18,4), days_supply string, drug string, rep string, npi string")
    assert [tuple(r) for r in O.overdue_refills(current).collect()] == [
        ("1", dt.date(2026, 5, 1), dt.date(2026, 5, 31), 30, 2, "D", "R", "1", Decimal(20), True)]


def test_underpaid_claims_show_the_usual_payment(spark):
    day = dt.datetime(2026, 5, 1)
    rows = [(1, " P ", 10, 15), (2, "P", 30, 15), (3, "P", 20, 20), (4, "P", -5, 9), (5, None, 1, 2)]
    window = spark.createDataFrame([("f", n, day, "1", payer, "D", Decimal(paid), Decimal(cost)) for n, payer, paid, cost in rows],
                                   "feed_file string, feed_row bigint, claim_date timestamp_ntz, rx_number string, payer_name string, drug string, "
                                   "paid decimal(18,4), program_cost decimal(18,4)")
    got = [(r.feed_row, r.payer, r.shortfall, r.peers, r.usual_paid) for r in O.underpaid_claims(window).collect()]
    assert got == [(1, "P", 5, 3, 20.0), (5, "Unknown", 1, 1, 1.0)]


def test_leads_compare_the_latest_year_with_scripts(spark):
    spend = spark.createDataFrame([("7.0", "Zorvex Pen", "2023", Decimal(9), Decimal(90)), ("7", "ZORVEX", "2023", Decimal(-4), None),
                                   ("7", "Zorvex", "2022", Decimal(50), Decimal(1)), ("8", "Other", "2023", None, Decimal(5)), (None, "Other", "2023", None, None)],
                                  "prscrbr_npi string, brnd_name string, year string, tot_clms decimal(18,4), tot_drug_cst decimal(18,4)")
    window = spark.createDataFrame([("7", "Zorvex 80Mg", "1", Decimal(3)), ("7", "Zorvex 5Mg", None, Decimal(4))], "npi string, drug string, rx_number string, paid decimal(18,4)")
    roster = spark.createDataFrame([("7",), ("7",), (None,)], "npi string")
    assert [tuple(r) for r in O.prescriber_leads(spend, window, roster).collect()] == [
        ("7", "zorvex", 9, 90, 1, 7, 8, True), ("8", "other", 0, 5, 0, 0, 0, False)]


def test_reports_agree_with_the_reports_they_extend(spark, odd):
    choices = followup.filter_choice_kpis(spark, odd).collect()
    year = next(r for r in choices if (r.date_range, r.rep) == ("Last Year", "All"))
    assert tuple(year)[4:] == tuple(claims.revenue_kpis(spark, odd).first())
    assert sum(r.rep == "All" for r in choices) == 5
    months = followup.rep_scorecard_monthly(spark, odd).groupBy("rep").agg(*[F.sum(c).alias(c) for c in ("scripts", "filled", "revenue")])
    card = claims.rep_scorecard(spark, odd).select("rep", "scripts", "filled", "revenue")
    assert sorted(map(tuple, months.collect())) == sorted(map(tuple, card.collect()))
    current = claims.claims_current_state(spark, odd).select("rx_number", "claim_day", "versions", "paid").collect()
    history = followup.claims_current_state_history(spark, odd).filter("is_current").select("rx_number", "claim_day", "version", "paid").collect()
    assert sorted(map(tuple, current)) == sorted(map(tuple, history))
    last = {r.month: r.cash for r in followup.cash_restatement(spark, odd).collect()}
    assert sum(last.values()) == sum(r.paid for r in current)


def test_window_over_a_stored_table_reads_only_its_months(spark, odd, scratch_dir):
    C.write_prepared_claims(claims.claims_prepare(spark, odd), f"{scratch_dir}/claims")
    plan = C.claims_in_window(spark.read.parquet(f"{scratch_dir}/claims"), DEFAULTS)._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
