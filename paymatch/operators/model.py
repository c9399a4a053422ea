"""A match-likelihood model learned from exactly matched pairs.

Candidate pairs share a blocking key that both feeds carry: the trimmed
merchant id, the card number as delivered (masked the same way in both
feeds) and the transaction day.  Pairs whose RRN and type match exactly are
the positive examples, other pairs in the same block the negatives.  The
features never look at the RRN, so the model can score pairs whose RRN was
lost or damaged.  Training and scoring run on Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER, GATEWAY
from paymatch.functions.parsing import PLACEHOLDER_RRN, compact_date, iso_date, plain_decimal, strip_space
from paymatch.operators.transforms import clean_acquirer, clean_gateway
from paymatch.plans.tables import stored_table

FEATURES = ["amount_gap", "same_amount", "same_type", "same_terminal", "same_auth_code"]


def _side(df: DataFrame, prefix: str, ids: list[str], merchant: str, card: str, day, amt: str,
          rrn: str, kind: str, terminal: str, auth: str) -> DataFrame:
    return df.select(
        *[F.col(i).alias(f"{prefix}_{i}") for i in ids],
        strip_space(merchant).alias("_m"), F.col(card).alias("_card"), day.alias("_d"),
        plain_decimal(amt, "decimal(38,10)").cast("double").alias(f"{prefix}_amount"),
        F.col(rrn).alias(f"{prefix}_rrn"), F.col(kind).alias(f"{prefix}_type"),
        strip_space(terminal).alias(f"{prefix}_terminal"), F.col(auth).alias(f"{prefix}_auth"),
    ).where(F.col("_m").isNotNull() & F.col("_card").isNotNull() & F.col("_d").isNotNull())


def candidate_pairs(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Gateway and acquirer rows sharing merchant, card and day, with features
    and the exact-match label."""
    g = _side(clean_gateway(gateway), "g", ["file_id", "line_no"], "gateway_merchant_id",
              "gateway_card_number", compact_date("gateway_local_date"), "gateway_transaction_amount",
              GATEWAY.rrn, GATEWAY.type_column, "gateway_terminal_id", "gateway_authorization_code")
    a = _side(clean_acquirer(acquirer), "a", ["file_id", "row_no"], "acquirer_merchant_id",
              "acquirer_card_number", iso_date("acquirer_transaction_date"), "acquirer_submitted_amount",
              ACQUIRER.rrn, ACQUIRER.type_column, "acquirer_terminal_id", "acquirer_auth_code")
    pairs = g.join(a, ["_m", "_card", "_d"])
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return pairs.select(
        "*",
        F.coalesce(F.abs(F.col("g_amount") - F.col("a_amount")), F.lit(1e6)).alias("amount_gap"),
        flag(F.col("g_amount") == F.col("a_amount")).alias("same_amount"),
        flag(F.col("g_type") == F.col("a_type")).alias("same_type"),
        flag(F.col("g_terminal") == F.col("a_terminal")).alias("same_terminal"),
        flag(F.col("g_auth") == F.col("a_auth")).alias("same_auth_code"),
        flag((F.col("g_rrn") == F.col("a_rrn")) & (F.col("g_rrn") != PLACEHOLDER_RRN)
             & (F.col("g_type") == F.col("a_type"))).alias("label"),
    )


def train(pairs: DataFrame) -> PipelineModel:
    """Fit a logistic regression on labelled candidate pairs."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assembler, lr]).fit(pairs)


def score(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add ``score``: the modelled probability that a pair is the same payment."""
    scored = model.transform(pairs)
    return scored.withColumn("score", vector_to_array("probability")[1])


def match_likelihood(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Score candidate pairs of gateway and acquirer rows that found no exact
    partner, with a model learned from the exactly matched pairs.

    Candidate pairs are stored: training reads them several times, and scoring once more.
    """
    pairs = stored_table(candidate_pairs(gateway, acquirer), "candidate-pairs")
    model = train(pairs)
    g_keys = (clean_gateway(gateway).where(F.col(GATEWAY.rrn) != PLACEHOLDER_RRN)
              .select(F.col(GATEWAY.rrn).alias("g_rrn"), F.col(GATEWAY.type_column).alias("g_type")).distinct())
    a_keys = (clean_acquirer(acquirer).where(F.col(ACQUIRER.rrn) != PLACEHOLDER_RRN)
              .select(F.col(ACQUIRER.rrn).alias("a_rrn"), F.col(ACQUIRER.type_column).alias("a_type")).distinct())
    open_pairs = (pairs.join(a_keys.withColumnRenamed("a_rrn", "g_rrn").withColumnRenamed("a_type", "g_type"),
                             ["g_rrn", "g_type"], "left_anti")
                  .join(g_keys.withColumnRenamed("g_rrn", "a_rrn").withColumnRenamed("g_type", "a_type"),
                        ["a_rrn", "a_type"], "left_anti"))
    return score(model, open_pairs).select(
        F.col("g_file_id").alias("gateway_file_id"), F.col("g_line_no").alias("gateway_line_no"),
        F.col("a_file_id").alias("acquirer_file_id"), F.col("a_row_no").alias("acquirer_row_no"),
        F.col("g_rrn").alias("gateway_rrn"), F.col("a_rrn").alias("acquirer_rrn"),
        *FEATURES, "score")
