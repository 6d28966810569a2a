"""A learned fraud probability from labelled history, as a complement to the fixed rules.

Features of a history row use only what was known at its time: its amount and
hour, the card's amount statistics over earlier days, the member's credit
score if it was updated before the row, and the implied speed from the card's
previous transaction.  Daily per-card partial sums are accumulated over days,
so no task ever sorts one card's raw rows.  A gradient-boosted tree model from
Spark ML is trained on the rows that are not held out.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import FRAUD, GENUINE
from cardsentry.functions.geo import great_circle_km
from cardsentry.operators.enrich import attach_coordinates
from cardsentry.operators.previous import with_previous

FEATURES = ["amount_d", "hour", "prior_n", "prior_mean", "prior_std", "amount_z", "amount_over_max", "score_d",
            "score_known", "prev_hours", "prev_km", "prev_speed"]


def labelled_rows(history: DataFrame) -> DataFrame:
    """History rows with a GENUINE or FRAUD label and a card, amount and time."""
    return history.where(
        F.col("status").isin(GENUINE, FRAUD) & F.col("card_id").isNotNull() & F.col("amount").isNotNull()
        & F.col("transaction_dt").isNotNull()
    ).withColumn("label", (F.col("status") == FRAUD).cast("double"))


def point_in_time_features(rows: DataFrame, scores: DataFrame, coords: DataFrame) -> DataFrame:
    """Feature columns of each labelled row from data at or before its time."""
    day = F.to_date("transaction_dt")
    daily = rows.groupBy("card_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("amount").cast("double")).alias("_s"),
        F.sum(F.col("amount").cast("double") ** 2).alias("_ss"), F.max("amount").alias("_mx"),
    )
    # One row per card and day: a card's running totals span at most its active days.
    before = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select(
        "card_id", "day",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("prior_n"),
        F.sum("_s").over(before).alias("_ps"), F.sum("_ss").over(before).alias("_pss"),
        F.max("_mx").over(before).alias("_pmax"),
    )
    x = rows.withColumn("day", day).join(prior, ["card_id", "day"], "left")
    mean = F.col("_ps") / F.col("prior_n")
    var = F.greatest(F.col("_pss") / F.col("prior_n") - mean * mean, F.lit(0.0))
    x = x.withColumn("prior_mean", F.when(F.col("prior_n") > 0, mean)).withColumn(
        "prior_std", F.when(F.col("prior_n") > 0, F.sqrt(var)))
    amount = F.col("amount").cast("double")
    x = x.withColumn("amount_d", amount).withColumn("hour", F.hour("transaction_dt").cast("double")).withColumn(
        "amount_z", (amount - F.col("prior_mean")) / (F.col("prior_std") + F.lit(1.0))).withColumn(
        "amount_over_max", amount / (F.col("_pmax") + F.lit(1.0)))
    known = scores.select("member_id", F.col("score").cast("double").alias("_score"), "updated_at")
    x = x.join(known, "member_id", "left")
    fresh = F.col("updated_at") <= F.col("transaction_dt")
    x = x.withColumn("score_d", F.when(fresh, F.col("_score"))).withColumn(
        "score_known", F.coalesce(fresh & F.col("_score").isNotNull(), F.lit(False)).cast("double"))
    x = attach_coordinates(x, coords, "postcode", "lat", "lon").withColumn("_t", F.unix_seconds("transaction_dt"))
    x = with_previous(x, "card_id", ["_t", "row_id"], ["transaction_dt", "lat", "lon"])
    hours = (F.unix_seconds("transaction_dt") - F.unix_seconds("prev_transaction_dt")) / F.lit(3600.0)
    km = great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    x = x.withColumn("prev_hours", hours).withColumn("prev_km", km).withColumn(
        "prev_speed", F.when(hours > 0, km / hours))
    return x


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")


def train(features: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the feature assembly and a gradient-boosted tree classifier."""
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    filled = features.fillna(0.0, subset=FEATURES)
    return Pipeline(stages=[_assembler(), gbt]).fit(filled)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``row_id`` and the predicted probability that the row is FRAUD."""
    scored = model.transform(features.fillna(0.0, subset=FEATURES))
    return scored.select("row_id", vector_to_array("probability")[1].alias("probability"))


def save_model(model: PipelineModel, path: str, training: DataFrame) -> dict:
    """Store the model with its training cut-off (latest training time) and row count."""
    meta_row = training.agg(F.max("transaction_dt").alias("cutoff"), F.count(F.lit(1)).alias("rows")).first()
    meta = {"training_cutoff": str(meta_row["cutoff"]), "training_rows": int(meta_row["rows"])}
    model.write().overwrite().save(f"{path}/model")
    spark = training.sparkSession
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata")
    return meta
