"""Edge cases of cleaning, matching, scoping and lookups on small invented rows.

All people, addresses and identifiers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxledger.functions.text import integer_text, money, parse_claim_date, title_case, zip5
from rxledger.operators import access as A
from rxledger.operators import drug_spend as D
from rxledger.operators import providers as P
from rxledger.sources.tables import PRINCIPALS, RAW_DRUG_SPEND, RAW_RESPONSES, RAW_TRACKER


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_money_text(spark):
    got = [r[0] for r in one_col(spark, ["$1,234.50", "(5)", "nan", None, "$-1,286.05", ""]).select(
        money("v")).collect()]
    assert got == [Decimal("1234.5"), 0, 0, 0, Decimal("-1286.05"), 0]
    assert one_col(spark, ["$10"]).select(money("v", strip_currency=False)).first()[0] == 0


def test_identifiers(spark):
    got = one_col(spark, ["1000000001.0", "unknown", None, " 1000000002 "]).select(integer_text("v")).collect()
    assert [r[0] for r in got] == ["1000000001", None, None, "1000000002"]
    assert one_col(spark, ["01234-5678"]).select(zip5("v")).first()[0] == "01234"


def test_title_case_restarts_after_non_letters(spark):
    got = one_col(spark, ["o'neil-vega 10mg/ml", "ALPHAZOL  10MG", "x\ty"]).select(title_case("v")).collect()
    assert [r[0] for r in got] == ["O'Neil-Vega 10Mg/Ml", "Alphazol  10Mg", "X\tY"]


def test_claim_date_forms(spark):
    vals = ["05-14-2026", "5/3/2025", "2025-06-11", "05-30-2025 16:47", "13-45-2025", "00-00-0000", "4/21/25",
            " 1-2-2025\t", "02-29-2025", "05-30-2025 25:00"]
    got = [r[0] for r in one_col(spark, vals).select(parse_claim_date("v")).collect()]
    assert got == [dt.datetime(2026, 5, 14), dt.datetime(2025, 5, 3), dt.datetime(2025, 6, 11),
                   dt.datetime(2025, 5, 30, 16, 47), None, None, None, dt.datetime(2025, 1, 2), None, None]


def test_deidentify_tracker(spark):
    rows = [("t.xlsx", 2, None, "ana  de quill", "555", "1/1/1970", "med\nline", None, None, "Dr. Quill", None,
             "ok", None, None, None, "a\nb", None),
            ("t.xlsx", 3, None, "  ", "555", None, None, None, None, None, None, None, None, None, None, None, None)]
    out = A.deidentify_tracker(spark.createDataFrame(rows, RAW_TRACKER))
    assert "phone_number" not in out.columns and "patient_dob" not in out.columns
    assert "patient_name" not in out.columns
    got = out.collect()
    assert len(got) == 1 and got[0].initials == "A.D.Q." and got[0].medication == "med | line"


def principals(spark, rows):
    return spark.createDataFrame(rows, PRINCIPALS)


def remits_with(spark, names):
    return spark.createDataFrame([("b.xlsx", i, n) for i, n in enumerate(names)],
                                 "source_workbook string, sheet_row bigint, doctor string")


def test_match_prescribers_needs_two_words_from_one_name(spark):
    users = A.base_entitlements(principals(spark, [
        ("v1@x.example", "viewer", "V1", None, ["Quill, Ana"], [], False),
        ("v2@x.example", "viewer", "V2", None, ["Quill, Ana", "Oakes, Ben"], [], False)]))
    remits = remits_with(spark, ["Ana Quill MD", "Quill,Ana", "Quill, Ben"])
    got = sorted((r.email, r.doctor) for r in A.match_prescribers(users, remits).collect())
    assert got == [("v1@x.example", "Ana Quill MD"), ("v1@x.example", "Quill,Ana"),
                   ("v2@x.example", "Ana Quill MD"), ("v2@x.example", "Quill,Ana")]


@pytest.mark.parametrize("threshold", [1, 2, 3])
def test_names_meet_as_if_all_pairs_were_compared(spark, threshold):
    # Made-up names, half of which share the first name Ana.
    rng = random.Random(1)
    names = sorted({" ".join([rng.choice(["Ana", "Bo"])] + rng.sample(["Quill", "Oakes", "Li", "Harka", "Voss", "Enn", "Tor"], rng.randrange(3))) for _ in range(60)})
    listed, others = names[::2], names[1::2] + ["Ana", "Quill, Ana MD"]
    got = A.name_pairs(spark.createDataFrame([(n,) for n in listed], "listed string"), spark.createDataFrame([(n,) for n in others], "name string"), threshold)

    def words(name):
        return {w.strip(",").lower() for w in name.split()} - {"md"}

    assert sorted(map(tuple, got.collect())) == sorted((a, b) for a in listed for b in others if len(words(a) & words(b)) >= threshold)


def test_registry_answers_with_changed_types_still_count(spark):
    # Made-up lookups.
    good = '{"result_count": "1", "extra": [], "results": [{"basic": {"name": "A, B"}, "addresses": [{"city": "X", "postal_code": 21390}]}]}'
    when = dt.datetime(2026, 1, 1)
    bodies = [("1.0", good), ("2", good[:-4]), ("2", '{"result_count": 0, "results": []}'), ("1", "[1]"), ("3", '{"result_count": 1, "results": [{"addresses": []}]}'),
              ("x", "{}"), ("4", '{"result_count": 1, "results": [null]}'), ("4", '{"result_count": 1, "results": [null]}')]
    rows = spark.createDataFrame([(n, when, b) for n, b in bodies], "npi string, fetched_at timestamp_ntz, body string")
    assert [tuple(r)[:6] for r in P.flatten_registry_responses(rows).collect()] == [("1", "A, B", "", "X", "", "21390")]
    got = sorted((r.npi or "", r.reason, r.resolved) for r in P.registry_lookup_faults(rows).collect())
    assert got == [("", "no_result", False), ("1", "unreadable", True), ("2", "no_result", False), ("2", "unreadable", False), ("3", "no_address", False), ("4", "no_result", False)]


def test_match_providers_one_word(spark):
    users = A.base_entitlements(principals(spark, [("v@x.example", "viewer", "V", None, ["Quill, Ana"], [], False)]))
    tracker = spark.createDataFrame([("t", 1, "Dr. Quill"), ("t", 2, "Ana Oakes"), ("t", 3, ""), ("t", 4, "Bo Li")],
                                    "source_workbook string, sheet_row bigint, provider string")
    got = sorted(r.sheet_row for r in A.match_providers(users, tracker).collect())
    assert got == [1, 2]


def test_entitlements_roles_and_access(spark):
    p = principals(spark, [
        ("a@x.example", "admin", "A", None, [], [], True),
        (" A@X.example ", "viewer", "A2", None, ["Quill, Ana"], [], False),
        ("r@x.example", "rep", "R", "Rep One", ["Quill, Ana"], ["Quill, Ana"], False),
        ("i@x.example", "investor", "I", "Rep One", [], [], False),
        ("e@x.example", "viewer", "E", None, [], [], False)])
    remits = remits_with(spark, ["Quill, Ana"])
    base = A.base_entitlements(p)
    users = {r.email: r for r in A.resolve_entitlements(p, A.match_prescribers(base, remits)).collect()}
    assert users["a@x.example"].role == "admin" and users["a@x.example"].remit_access is True
    assert users["r@x.example"].remit_access is True and users["r@x.example"].remit_list == ["Quill, Ana"]
    assert users["i@x.example"].role is None and users["i@x.example"].remit_access is False
    assert users["e@x.example"].remit_access is False


def test_scope_claims_per_role(spark):
    p = principals(spark, [
        ("a@x.example", "admin", "A", None, [], [], False),
        ("r@x.example", "rep", "R", "Rep One", ["Quill, Ana"], [], False),
        ("v@x.example", "viewer", "V", None, ["oakes, ben"], [], False),
        ("n@x.example", "viewer", "N", None, [], [], False),
        ("i@x.example", "investor", "I", "Rep One", [], [], False),
        ("u@x.example", "auditor", "U", None, ["Quill, Ana"], [], False)])
    claims = spark.createDataFrame(
        [("f", 1, "rep one", "Quill, Ana"), ("f", 2, "Rep Two", "QUILL, ANA"), ("f", 3, "Rep Two", "Oakes, Ben"),
         ("f", 4, "Rep One", None), ("f", 5, "Rep Two", " Oakes, Ben")],
        "feed_file string, feed_row bigint, rep string, prescriber_full_name string")
    got = {}
    for r in A.scope_claims(A.base_entitlements(p), claims).collect():
        got.setdefault(r.email, []).append(r.feed_row)
    assert sorted(got["a@x.example"]) == [1, 2, 3, 4, 5]
    assert sorted(got["r@x.example"]) == [1, 2, 4]
    assert sorted(got["v@x.example"]) == [3]
    assert set(got) == {"a@x.example", "r@x.example", "v@x.example"}


def test_scope_roster_investor_counts(spark):
    p = principals(spark, [("i@x.example", "investor", "I", "Rep One", [], [], False),
                           ("r@x.example", "rep", "R", "rep one", [], [], False)])
    roster = spark.createDataFrame([("Dr A", "1", "Rep One"), ("Dr B", "2", "Rep One"), ("Dr A", "1", "Rep One"),
                                    ("Dr C", "3", "Rep Two"), ("Dr D", "4", None)],
                                   "doctor_name string, npi string, bizdev string")
    rows = A.scope_roster(p, roster).collect()
    inv = sorted((r.bizdev, r.doctors) for r in rows if r.email == "i@x.example")
    assert inv == [("Rep One", 2), ("Rep Two", 1)]
    assert len([r for r in rows if r.email == "r@x.example"]) == 3


def test_registry_bodies(spark):
    def body(count, name="", last="QUILL", first="ANA", addr=True, postal="123456789"):
        res = {"basic": {"name": name, "last_name": last, "first_name": first},
               "addresses": [{"address_1": "1 Main", "city": "Town", "state": "ST", "postal_code": postal}]
               if addr else []}
        return json.dumps({"result_count": count, "results": [res] if count else []})
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [("1.0", t0, body(1)), ("1", t1, body(1, name="Newer Name")), ("2", t0, body(0)),
            ("3", t0, body(1, addr=False)), ("4", t0, '{"result_count": 1, "results": [')]
    got = {r.npi: r for r in P.flatten_registry_responses(spark.createDataFrame(rows, RAW_RESPONSES)).collect()}
    assert set(got) == {"1"} and got["1"].name == "Newer Name" and got["1"].zip == "12345"


def test_registry_refresh_is_insert_only_and_idempotent(spark):
    roster = spark.createDataFrame([("A", "1"), ("B", "2"), ("C", None)], "doctor_name string, npi string")
    registry = spark.createDataFrame([("1", "OLD", "a", "c", "s", "00001")], "npi string, name string, address string,"
                                     " city string, state string, zip string")
    flat = spark.createDataFrame([("1", "NEW", "a", "c", "s", "00001"), ("2", "B", "b", "c", "s", "00002")],
                                 "npi string, name string, address string, city string, state string, zip string")
    once = P.refresh_registry(roster, registry, flat)
    assert sorted((r.npi, r.name) for r in once.collect()) == [("1", "OLD"), ("2", "B")]
    twice = P.refresh_registry(roster, once, flat)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_drug_spend_unit_costs(spark):
    rows = [(i, "1", "b", "g", c, "1", "100", None, "2024") for i, c in enumerate(["4", "0", "-1", None, "n/a"])]
    got = [r.cost_per_claim for r in D.convert_drug_spend(spark.createDataFrame(rows, RAW_DRUG_SPEND))
           .orderBy("spend_row_id").collect()]
    assert got == [25.0, None, None, None, None]


def test_drop_identifiers_raw_and_snake_names(spark):
    df = spark.createDataFrame([(1, "x", "y", "z")], "a int, `Patient Full Name` string, mrn string, drug string")
    assert A.drop_identifiers(df).columns == ["a", "drug"]


def test_geocode_keeps_unknown_zip_with_null_coordinates(spark):
    pts = spark.createDataFrame([("01234", 1.0, 2.0)], "postal_code string, latitude double, longitude double")
    rows = spark.createDataFrame([("01234",), ("1234",), (None,)], "zip string")
    got = sorted(P.geocode_rows(rows, pts).select("zip", "latitude").collect())
    assert got == [("01234", 1.0), ("1234", None)]


def test_patients_by_zip_first_present_city(spark):
    pts = spark.createDataFrame([("01234", 1.0, 2.0)], "postal_code string, latitude double, longitude double")
    rows = spark.createDataFrame(
        [("f", 1, "01234", "p1", "R1", None, None), ("f", 2, "01234", "p1", None, "Town", "ST"),
         ("f", 3, "01234", "p2", "R3", "Other", "XX"), ("f", 4, "99999", "p9", "R4", "Nowhere", "ZZ")],
        "feed_file string, feed_row bigint, zip string, patient_full_name string, rx_number string, "
        "prescriber_city string, prescriber_state string")
    got = P.patients_by_zip(rows, pts).collect()
    assert [(r.zip, r.patients, r.claims, r.city, r.state) for r in got] == [("01234", 2, 2, "Town", "ST")]


def test_providers_by_zip_first_five_names(spark):
    located = spark.createDataFrame(
        [(str(n), f"N{n}", "00001", "C", "S", 1.0, 2.0) for n in range(7, 0, -1)],
        "npi string, name string, zip string, city string, state string, latitude double, longitude double")
    by_npi = spark.createDataFrame([("3", 4, Decimal(10))], "npi string, scripts bigint, revenue decimal(38,4)")
    r = P.providers_by_zip(located, by_npi).first()
    assert (r.providers, r.scripts, r.names, r.more, r.active, r.weight) == (
        7, 4, ["N1", "N2", "N3", "N4", "N5"], True, True, 11)


def test_facet_values_counts(spark):
    from rxledger.operators.facets import facet_values
    reps = spark.createDataFrame([("a", "a"), ("b", None), ("a", ""), (None, "a")], "rep string, team string")
    st = spark.createDataFrame([("",), ("x",)], "status string")
    got = sorted(tuple(r) for r in facet_values([(reps, {"rep": "rep", "team": "team"}), (st, {"status": "status"})], omit_empty=("status",)).collect())
    assert got == [("rep", "a", 2), ("rep", "b", 2), ("status", "x", 1), ("team", "", 2), ("team", "a", 2)]


def test_roster_npi(spark):
    raw = spark.createDataFrame([("A", "1000000001.0", "b", "p", "s"), ("B", None, "b", "p", "s")],
                                "doctor_name string, npi string, bizdev string, pcc string, specialty string")
    assert [r.npi for r in P.prepare_roster(raw).collect()] == ["1000000001", None]


def test_money_in_columns_is_decimal(spark):
    assert dict(one_col(spark, ["1"]).select(money("v").alias("m")).dtypes)["m"] == "decimal(18,4)"
    assert one_col(spark, ["1.23456"]).select(F.lit(1)).count() == 1


def test_filter_facets_all_means_no_filter(spark):
    from rxledger.operators.facets import filter_facets
    df = spark.createDataFrame([("a", "2025-01"), ("b", "2025-01"), ("a", "2025-02")], "doctor string, month string")
    assert filter_facets(df, doctor="a", month="All").count() == 2
    assert filter_facets(df, doctor="a", month="2025-02").count() == 1


def test_roster_npi_column_found_by_name(spark):
    raw = spark.createDataFrame([("A", "1000000001.0")], "doctor_name string, `Doctor NPI` string")
    assert P.prepare_roster(raw).first().npi == "1000000001"
    assert P.prepare_roster(spark.createDataFrame([("A",)], "doctor_name string")).first().npi is None


def test_drug_spend_csv_to_parquet(spark, scratch_dir):
    import os
    src = os.path.join(scratch_dir, "spend.csv")
    with open(src, "w") as f:
        f.write("Spend_Row_Id,Tot_Clms,Tot_Benes,Tot_Drug_Cst\n1,4,2,100\n2,0,n/a,50\n")
    dst = os.path.join(scratch_dir, "spend.parquet")
    assert D.drug_spend_csv_to_parquet(spark, src, dst) == 2
    got = {r.spend_row_id: (r.cost_per_claim, r.cost_per_bene) for r in spark.read.parquet(dst).collect()}
    assert got == {1: (25.0, 50.0), 2: (None, None)}


def test_login_with_two_roles_sees_each_roster_row_once(spark):
    # Invented logins and roster; the roster repeats one row itself.
    from rxledger.operators.access import scope_roster

    who = spark.createDataFrame(
        [("a@x.test", "admin", None, None), ("A@x.test ", "viewer", None, ["Moss, Dana"])],
        "email string, role string, bizdev_name string, doctors array<string>")
    roster = spark.createDataFrame([("Moss, Dana", "1", "Rep A"), ("Moss, Dana", "1", "Rep A"), ("Park, Lee", "2", "Rep B")],
                                   "doctor_name string, npi string, bizdev string")
    assert sorted(r.doctor_name for r in scope_roster(who, roster).collect()) == ["Moss, Dana", "Moss, Dana", "Park, Lee"]
