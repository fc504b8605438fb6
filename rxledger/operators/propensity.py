"""Fill propensity: the chance an open unpaid script is paid within 30 days.

Training examples come from the claims history itself. Every unpaid extract
line whose 30-day outcome is already observable is labelled 1 when a later
version of the same claim (same Rx number and claim day) arrived paid within
30 days of that line's extract, else 0. A logistic regression over the
workflow priority, payer message, inventory type, drug, rep, WAC price and
claim age at extract is trained with Spark MLlib and applied to the open
worklist. Training and scoring are distributed; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..params import NETWORK_REJECTION
from ..session import checkpoint_root

CATEGORICAL = ("priority", "message_key", "inventory_type", "drug", "rep")


def message_key(col: Column) -> Column:
    key = F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(F.when(key.contains(NETWORK_REJECTION), F.lit(NETWORK_REJECTION)).otherwise(key), F.lit("NONE"))


def features(lines: DataFrame) -> DataFrame:
    """Model inputs of claim lines (unpaid lines or open scripts)."""
    age = F.greatest(F.datediff(F.to_date("extracted_at"), F.to_date("claim_date")), F.lit(0)).cast("double")
    return (lines.withColumn("priority", F.coalesce(F.col("rx_priority"), F.lit("Unknown")))
            .withColumn("message_key", message_key(F.col("primary_claim_message")))
            .withColumn("log_wac", F.log1p(F.greatest(F.col("wac_price").cast("double"), F.lit(0.0))))
            .withColumn("log_age", F.log1p(age)))


def labelled_examples(prepared: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Unpaid lines with a known outcome and ``label`` 1 when paid within the horizon.

    The first paid extract of each claim is one aggregate per claim, joined
    back on the claim key; the observation cut-off is a scalar subquery.
    """
    claims = prepared.filter(F.col("rx_number").isNotNull()).withColumn("claim_day", F.to_date("claim_date"))
    first_paid = (claims.filter(F.col("paid") > 0).groupBy("rx_number", "claim_day")
                  .agg(F.min("extracted_at").alias("paid_at")))
    horizon = F.make_dt_interval(F.lit(horizon_days))
    latest = claims.select(F.max("extracted_at")).scalar()
    unpaid = claims.filter((F.col("paid") == 0) & (F.col("extracted_at") + horizon <= latest))
    joined = unpaid.join(first_paid, ["rx_number", "claim_day"], "left")
    label = (F.col("paid_at").isNotNull() & (F.col("paid_at") > F.col("extracted_at"))
             & (F.col("paid_at") <= F.col("extracted_at") + horizon))
    return features(joined).withColumn("label", label.cast("double"))


def build_pipeline(reg: float = 0.01) -> Pipeline:
    idx = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                         handleInvalid="keep")]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["log_wac", "log_age"],
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[*idx, enc, vec, lr])


def fit(examples: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the pipeline on labelled examples.

    Fitting passes over the examples several times (indexing, then the
    optimizer's iterations), so their lineage is cut first with a reliable
    checkpoint in the shared checkpoint folder; a lost executor then
    re-reads the checkpoint instead of re-preparing the claims.
    """
    checkpoint_root(examples.sparkSession)
    model_cols = [*CATEGORICAL, "log_wac", "log_age", "label"]
    return build_pipeline(reg).fit(examples.select(*model_cols).checkpoint())


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``propensity``: the model's probability of payment within the horizon."""
    out = model.transform(features(rows))
    return out.withColumn("propensity", vector_to_array("probability")[1])
