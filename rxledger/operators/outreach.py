"""Work lists for calls and appeals: overdue refills, untapped prescribers and underpaid claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, integer_text
from ..params import ReportParams
from .common import TOTAL, dsum


def overdue_refills(current: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Prescriptions whose last paid fill has run out by ``as_of``, most recently run out first.

    ``current`` holds one current row per claim with its ``days_supply`` text.
    Prescriptions whose last fill has no usable supply are left out.
    """
    as_of, filled = F.lit(params.as_of), F.col("paid") > 0
    days = integer_text("days_supply").try_cast("int")
    fill = F.struct("claim_day", days.alias("days"), "drug", "rep", "npi", "paid")
    scripts = current.filter(F.col("claim_day") <= as_of).groupBy("rx_number").agg(
        F.max_by(F.when(filled, fill), F.when(filled, F.col("claim_day"))).alias("last"), F.count_if(filled).alias("fills"),
        F.max(F.when(F.col("paid") == 0, F.col("claim_day"))).alias("unpaid_day"))
    run_out = scripts.filter(F.col("last.days") > 0).withColumn("run_out", F.date_add("last.claim_day", F.col("last.days")))
    return (run_out.filter(F.col("run_out") < as_of).select(
        "rx_number", F.col("last.claim_day").alias("last_fill"), "run_out",
        F.datediff(as_of, "run_out").cast("bigint").alias("days_overdue"), "fills", "last.drug", "last.rep", "last.npi",
        F.col("last.paid").alias("last_paid"),
        F.coalesce(F.col("unpaid_day") > F.col("last.claim_day"), F.lit(False)).alias("refill_pending"))
        .orderBy("days_overdue", "rx_number"))


def brand_word(drug: str) -> Column:
    """The first word of a drug's name in lower case; null when there is none."""
    word = F.regexp_extract(drug, r"(?U)(\S+)", 1)
    return F.when(word != "", F.lower(word))


def prescriber_leads(spend: DataFrame, windowed: DataFrame, roster: DataFrame) -> DataFrame:
    """Per prescriber and brand: the public claim volume of the latest year beside the scripts sent here.

    Unreadable and negative public figures count as 0. Both sides are summed per
    prescriber and brand before they are joined.
    """
    latest = spend.select(F.max("year")).scalar()

    def volume(name: str) -> Column:
        return dsum(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)))

    market = (spend.filter(F.col("year") == latest)
              .select(integer_text("prscrbr_npi").alias("npi"), brand_word("brnd_name").alias("brand"), "tot_clms", "tot_drug_cst")
              .dropna(subset=["npi", "brand"]).groupBy("npi", "brand")
              .agg(volume("tot_clms").alias("market_claims"), volume("tot_drug_cst").alias("market_cost")))
    sent = windowed.groupBy("npi", brand_word("drug").alias("brand")).agg(F.count("rx_number").alias("scripts"), dsum("paid").alias("revenue"))
    known = roster.select("npi").dropna().distinct().withColumn("onboarded", F.lit(True))
    scripts = F.coalesce("scripts", F.lit(0)).cast("bigint")
    return (market.join(sent, ["npi", "brand"], "left").join(known, "npi", "left").select(
        "npi", "brand", "market_claims", "market_cost", scripts.alias("scripts"),
        F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"),
        F.greatest(F.col("market_claims") - scripts, F.lit(0)).cast(TOTAL).alias("untapped"),
        F.coalesce("onboarded", F.lit(False)).alias("onboarded"))
        .orderBy(F.col("untapped").desc(), "npi", "brand"))


def underpaid_claims(windowed: DataFrame) -> DataFrame:
    """Paid claims that brought less than their acquisition cost, largest shortfall first.

    ``windowed`` carries ``payer_name``. ``usual_paid`` is the median that the same
    payer pays for the same drug, over all paid claims.
    """
    paid = windowed.filter(F.col("paid") > 0).withColumn("payer", F.coalesce(blank_to_null("payer_name"), F.lit("Unknown")))
    usual = paid.groupBy("payer", "drug").agg(F.count(F.lit(1)).alias("peers"), F.median(F.col("paid").cast("double")).alias("usual_paid"))
    return (paid.filter(F.col("paid") < F.col("program_cost")).join(usual, ["payer", "drug"]).select(
        "feed_file", "feed_row", "claim_date", "rx_number", "payer", "drug", "paid", "program_cost",
        (F.col("program_cost") - F.col("paid")).cast("decimal(18,4)").alias("shortfall"), "peers", "usual_paid")
        .orderBy(F.col("shortfall").desc(), "feed_file", "feed_row"))
