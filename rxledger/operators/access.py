"""Who may see what: entitlements, row scoping, name matching and masking.

Scoping is computed for every user at once. Each user's rights become rows
of a small grant table ``(email, kind, value)``; each fact row lists the keys
it can be reached by; one equi-join pairs them. The grant table is tiny and
broadcast after a size check, so the hot ``all`` key of administrators costs
no shuffle, and no cross join is planned.

Name matching joins on shared words between distinct names only, never
between raw rows, so its cost follows the number of distinct spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..params import IDENTIFIER_COLUMNS, NAME_STOP_WORDS
from .common import small_side

ROLE_RANK = {"admin": 1, "rep": 2, "viewer": 3}


def drop_identifiers(df: DataFrame, deny: tuple[str, ...] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop patient-identifying columns (by trimmed name, case-sensitive).

    This is a column deny-list: free text, Rx numbers and dates pass through,
    so the result is not anonymous. Dropping columns also prunes them from the
    scan.
    """
    gone = [c for c in df.columns if c.strip() in set(deny)]
    return df.drop(*gone)


def initials(col: Column | str) -> Column:
    """Upper-case dotted initials of each whitespace-separated word (``A.D.Q.``)."""
    c = F.col(col) if isinstance(col, str) else col
    words = F.filter(F.split(strip_ws(c), r"(?U)\s+"), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lit("."))), "")


def _flatten_lines(col: str) -> Column:
    return strip_ws(F.regexp_replace(F.col(col), r"\r?\n", " | "))


TRACKER_MASKED = [
    "source_workbook", "sheet_row", "entry_date", "initials", "medication", "telehealth_date", "insurance_type",
    "provider", "pharmacy", "status", "tracking_number", "pa_key", "pa_dates", "team_notes", "copay_card",
]


def deidentify_tracker(raw: DataFrame) -> DataFrame:
    """Mask the onboarding tracker: initials for names, phone and birth date dropped.

    Newlines in medication, insurance, status and notes become `` | `` so each
    record stays on one line; rows without a patient name are dropped.
    """
    named = raw.filter(F.regexp_like(F.col("patient_name"), F.lit(r"(?U)\S")))
    out = named.withColumn("initials", initials("patient_name"))
    for c in ("medication", "insurance_type", "status", "team_notes"):
        out = out.withColumn(c, _flatten_lines(c))
    return out.select(*TRACKER_MASKED)


def resolve_entitlements(principals: DataFrame, remit_matches: DataFrame | None = None) -> DataFrame:
    """One row per login: its role, prescriber lists and partner-report access.

    A login may appear several times; admin beats rep beats viewer, and other
    roles cannot log in (role null). ``remit_matches`` holds the
    ``(email, ...)`` pairs found by :func:`match_prescribers`; a rep or viewer
    has remittance access only when that list is non-empty and matched.
    """
    rank = F.coalesce(*[F.when(F.col("role") == r, F.lit(n)) for r, n in ROLE_RANK.items()], F.lit(99))
    keyed = principals.select(
        F.lower(strip_ws("email")).alias("email"), rank.alias("rank"), "name", "bizdev_name",
        F.coalesce("doctors", F.array().cast("array<string>")).alias("doctors"),
        F.coalesce("remittance_doctors", F.array().cast("array<string>")).alias("remittance_doctors"),
        F.coalesce("remittance_admin", F.lit(False)).alias("remittance_admin"))
    payload = F.struct("rank", "name", "bizdev_name", "doctors", "remittance_doctors", "remittance_admin")
    best = keyed.groupBy("email").agg(F.min_by(payload, F.struct("rank", "name")).alias("w")).select("email", "w.*")
    role = F.coalesce(*[F.when(F.col("rank") == n, F.lit(r)) for r, n in ROLE_RANK.items()])
    empty = F.array().cast("array<string>")
    remit_list = (F.when(F.col("role") == "rep", F.col("remittance_doctors"))
                  .when(F.col("role") == "viewer", F.col("doctors")).otherwise(empty))
    users = best.withColumn("role", role).withColumn("remit_list", remit_list)
    if remit_matches is None:
        matched = users.select("email").limit(0).withColumn("_m", F.lit(True))
    else:
        matched = remit_matches.select("email").distinct().withColumn("_m", F.lit(True))
    out = users.join(matched, "email", "left")
    access = (F.when(F.col("role") == "admin", F.col("remittance_admin"))
              .when(F.col("role").isin("rep", "viewer"), (F.size("remit_list") > 0) & F.coalesce("_m", F.lit(False)))
              .otherwise(F.lit(False)))
    return out.select("email", "role", "name", "bizdev_name", "doctors", "remit_list",
                      access.alias("remit_access"))


def base_entitlements(principals: DataFrame) -> DataFrame:
    """Entitlements without the remittance-access test (roles and lists only)."""
    return resolve_entitlements(principals, None)


# ---------------------------------------------------------------- name words

def strict_name_words(col: Column | str) -> Column:
    """Distinct words of a prescriber name for strict matching.

    Lower-cased and trimmed; ``Last, First`` is rewritten to ``First Last``;
    split on whitespace; edge ``.`` and ``,`` stripped; credentials removed.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(strip_ws(c))
    comma = F.instr(t, ",")
    swapped = F.when(comma > 0, F.concat(strip_ws(F.substring(t, comma + 1, F.length(t))), F.lit(" "),
                                         strip_ws(F.substring_index(t, ",", 1)))).otherwise(t)
    words = F.transform(F.split(strip_ws(swapped), r"(?U)\s+"), lambda w: F.regexp_replace(w, r"^[.,]+|[.,]+$", ""))
    stop = F.array(*[F.lit(w) for w in NAME_STOP_WORDS])
    return F.array_distinct(F.array_except(words, stop))


def loose_name_words(col: Column | str) -> Column:
    """Distinct words of a provider text for loose matching.

    Whitespace words longer than two characters, then lower-cased with edge
    ``.`` and ``,`` stripped. Credentials and titles stay (``Dr.`` gives ``dr``).
    """
    c = F.col(col) if isinstance(col, str) else col
    words = F.filter(F.split(strip_ws(c), r"(?U)\s+"), lambda w: F.length(w) > 2)
    return F.array_distinct(F.transform(words, lambda w: F.regexp_replace(F.lower(w), r"^[.,]+|[.,]+$", "")))


def _listed_names(users: DataFrame) -> DataFrame:
    return (users.select("email", F.explode("remit_list").alias("listed"))
            .filter(F.col("listed").isNotNull()).distinct())


def name_pairs(listed: DataFrame, names: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``(listed, name)`` of distinct names that share at least ``threshold`` distinct words.

    Names meet through their rarest words only. Of two names that share ``threshold`` words,
    each has one of these among all but its ``threshold - 1`` most common words. So for two shared
    words, a common first name pairs nobody. Names that meet are then compared by all their words.
    """
    words = listed.select(F.lit(True).alias("is_listed"), F.col("listed").alias("name")).unionByName(names.select(F.lit(False).alias("is_listed"), "name"))
    words = words.where(F.col("name").isNotNull()).distinct().select("is_listed", "name", F.explode(strict_name_words("name")).alias("word"))
    ranked = words.join(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word").groupBy("is_listed", "name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"]).alias("words"))
    # An index of words that the names have ``threshold`` of; shorter names match nothing.
    index = ranked.where(F.size("words") >= threshold).select(
        "is_listed", "name", "words", F.explode(F.slice("words", F.lit(1), F.size("words") - (threshold - 1))).alias("word"))
    left = index.where("is_listed").select("word", F.col("name").alias("listed"), F.col("words").alias("listed_words"))
    met = index.where("not is_listed").join(left, "word")
    return met.where(F.size(F.array_intersect("words", "listed_words")) >= threshold).select("listed", "name").distinct()


def match_prescribers(users: DataFrame, remits: DataFrame, threshold: int = 2) -> DataFrame:
    """Remittance rows matching each user's listed names: ``threshold`` shared words with one name.

    Words from two different listed names never add up. An empty list
    matches nothing.
    """
    listed = _listed_names(users)
    doctors = remits.select(F.col("doctor").alias("name")).filter(F.col("name").isNotNull()).distinct()
    pairs = name_pairs(listed.select("listed"), doctors, threshold)
    user_doctor = listed.join(pairs, "listed").select("email", F.col("name").alias("doctor")).distinct()
    return (remits.select("source_workbook", "sheet_row", "doctor")
            .join(user_doctor, "doctor")
            .select("email", "source_workbook", "sheet_row", "doctor"))


def match_providers(users: DataFrame, tracker: DataFrame) -> DataFrame:
    """Tracker rows whose provider shares a word with a rep's or viewer's listed names.

    One shared word suffices, so a title or a common first name can match
    another provider's rows: use it to narrow a worklist, not as access
    control.
    """
    return (tracker.select("source_workbook", "sheet_row", "provider")
            .join(provider_users(users, tracker), "provider")
            .select(F.explode("emails").alias("email"), "source_workbook", "sheet_row", "provider"))


def provider_users(users: DataFrame, tracker: DataFrame) -> DataFrame:
    """For each distinct provider, the reps and viewers with a listed name that shares a word with it.

    Providers meet the set of users of each word, not the listed names that hold it.
    """
    listed = _listed_names(users.filter(F.col("role").isin("rep", "viewer")))
    by_word = listed.select("email", F.explode(loose_name_words("listed")).alias("word")).groupBy("word").agg(F.collect_set("email").alias("emails"))
    providers = (tracker.select("provider").filter(F.col("provider").isNotNull() & (F.col("provider") != "")).distinct()
                 .select("provider", F.explode(loose_name_words("provider")).alias("word")))
    return providers.join(by_word, "word").groupBy("provider").agg(F.array_distinct(F.flatten(F.collect_list("emails"))).alias("emails"))


def principal_tracker(users: DataFrame, tracker: DataFrame) -> DataFrame:
    """Per user with partner-report access: the tracker rows of each status they may see, and the latest entry date.

    Rows are counted per provider and status first, so no tracker row is repeated for
    the users who see it. Administrators see all rows, others those of their providers.
    """
    counted = tracker.groupBy("provider", "status").agg(F.count(F.lit(1)).alias("entries"), F.max("entry_date").alias("last_entry"))

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "status").agg(F.sum("entries").alias("entries"), F.max("last_entry").alias("last_entry"))

    allowed = users.where("remit_access")
    admins = allowed.where("role = 'admin'").select("email", F.lit("all").alias("sees"))
    everything = summed(counted.withColumn("sees", F.lit("all")), "sees").join(admins, "sees").select("email", "status", "entries", "last_entry")
    own = counted.join(provider_users(allowed, counted), "provider").select(F.explode("emails").alias("email"), "status", "entries", "last_entry")
    return everything.unionByName(summed(own, "email")).orderBy("email", F.desc("entries"), "status")


# ------------------------------------------------------------------- scoping

def _claim_grants(users: DataFrame) -> DataFrame:
    """``(email, kind, value, bizdev)`` rows granting claim visibility."""
    admins = users.filter(F.col("role") == "admin").select(
        "email", F.lit("all").alias("kind"), F.lit("*").alias("value"), F.lit(None).cast("string").alias("bizdev"))
    reps = users.filter(F.col("role") == "rep").select(
        "email", F.lit("rep").alias("kind"), F.lower("bizdev_name").alias("value"),
        F.lower("bizdev_name").alias("bizdev"))
    doctors = users.filter(F.col("role").isin("rep", "viewer")).select(
        "email", F.lit("prescriber").alias("kind"), F.explode("doctors").alias("d"),
        F.when(F.col("role") == "rep", F.lower("bizdev_name")).alias("bizdev")
    ).select("email", "kind", F.lower("d").alias("value"), "bizdev")
    return admins.unionByName(reps).unionByName(doctors).filter(F.col("value").isNotNull()).distinct()


def scope_claims(users: DataFrame, claims: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(email, claim)`` pairs for every claim each user may see.

    Admins see all claims, reps their own rep name or assigned prescribers,
    viewers their assigned prescribers; comparisons are lower-cased without
    trimming. A rep reaching a claim both ways gets it once: the prescriber
    path skips claims the rep path already covers, so no deduplicating
    shuffle of the output is needed.
    """
    keep = keep or ["feed_file", "feed_row"]
    grants = small_side(_claim_grants(users))
    keys = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("*").alias("value")),
        F.struct(F.lit("rep").alias("kind"), F.lower("rep").alias("value")),
        F.struct(F.lit("prescriber").alias("kind"), F.lower("prescriber_full_name").alias("value")),
    )
    exploded = (claims.select(*keep, F.lower("rep").alias("_rep_l"), F.explode(keys).alias("_k"))
                .select(*keep, "_rep_l", "_k.kind", "_k.value").filter(F.col("value").isNotNull()))
    joined = exploded.join(grants, ["kind", "value"])
    dup = (F.col("kind") == "prescriber") & F.col("bizdev").isNotNull() & F.coalesce(
        F.col("_rep_l") == F.col("bizdev"), F.lit(False))
    return joined.filter(~dup).select("email", *keep)


def scope_roster(principals: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster rows each principal may see; investors get prescriber counts per business developer.

    Roles are taken as given per principal row (email trimmed and lower-cased).
    A login with several roles sees each roster row once; rows that the roster
    itself repeats stay repeated.
    """
    roster = roster.withColumn("_row", F.monotonically_increasing_id())
    p = principals.select(F.lower(strip_ws("email")).alias("email"), "role", "bizdev_name",
                          F.coalesce("doctors", F.array().cast("array<string>")).alias("doctors"))
    admins = p.filter(F.col("role") == "admin").select("email", F.lit("all").alias("kind"), F.lit("*").alias("value"))
    reps = p.filter(F.col("role") == "rep").select("email", F.lit("bizdev").alias("kind"),
                                                   F.lower("bizdev_name").alias("value"))
    viewers = (p.filter(F.col("role") == "viewer")
               .select("email", F.lit("doctor").alias("kind"), F.explode("doctors").alias("d"))
               .select("email", "kind", F.lower("d").alias("value")).distinct())
    grants = small_side(admins.unionByName(reps).unionByName(viewers).filter(F.col("value").isNotNull()))
    keys = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("*").alias("value")),
        F.struct(F.lit("bizdev").alias("kind"), F.lower("bizdev").alias("value")),
        F.struct(F.lit("doctor").alias("kind"), F.lower("doctor_name").alias("value")),
    )
    rows = (roster.select("_row", "doctor_name", "npi", "bizdev", F.explode(keys).alias("_k"))
            .select("_row", "doctor_name", "npi", "bizdev", "_k.kind", "_k.value").filter(F.col("value").isNotNull()))
    seen = rows.join(grants, ["kind", "value"]).dropDuplicates(["email", "_row"]).select(
        "email", "doctor_name", "npi", "bizdev", F.lit(None).cast("bigint").alias("doctors"))
    counts = (roster.filter(F.col("bizdev").isNotNull()).groupBy("bizdev")
              .agg(F.count_distinct("doctor_name").alias("doctors")))
    # One small array of per-developer counts (one entry per business
    # developer) handed to every investor row; no join is planned for it.
    table = counts.select(F.collect_list(F.struct("bizdev", "doctors"))).scalar()
    inv = (p.filter(F.col("role") == "investor").select("email").distinct().select("email", F.explode(table).alias("_c"))
           .select("email", F.lit(None).cast("string").alias("doctor_name"), F.lit(None).cast("string").alias("npi"),
                   "_c.bizdev", "_c.doctors"))
    return seen.unionByName(inv)
