"""Learned models on current listings, trained with Spark ML on a time split.

* Price: a linear model of log price on the training median log price of the listing's
  (region, category, type) group -- falling back to (category, type), then to all
  training listings -- and on how far its
  log floor area sits from that group's median. It contains the group-median predictor
  as a special case and adds what floor area explains.
* Business seller: logistic regression on hashed words of the seller name and title and
  on how many listings the seller's phone holds in the training period.

Group statistics are aggregations keyed by group; fitting is Spark ML's distributed
solvers, so nothing is collected to the driver but the model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.functions.text import nfc, strip_whitespace
from propflow.operators.listings import serving_snapshot

SPLIT_MS = 1754006400000  # 2025-08-01T00:00Z: train before, score at or after


def _group_medians(train: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return (train.groupBy(*keys)
            .agg(F.percentile_approx("lp", 0.5, 10000).alias(f"{prefix}_lp"),
                 F.percentile_approx("la", 0.5, 10000).alias(f"{prefix}_la")))


def price_model(flat: DataFrame, split_ms: int = SPLIT_MS) -> DataFrame:
    """``list_id, price, predicted_price`` for current listings posted at or after
    ``split_ms``, from a model fitted on those posted before."""
    snap = (serving_snapshot(flat.drop("body"))
            .where((F.col("price") > 0) & F.col("type").isNotNull()
                   & F.col("category").isNotNull() & F.col("region").isNotNull()
                   & F.col("list_time").isNotNull())
            .withColumn("lp", F.ln(F.col("price").cast("double")))
            .withColumn("la", F.when(F.col("area") > 0, F.ln("area"))))
    train = snap.where(F.col("list_time") < split_ms)
    test = snap.where(F.col("list_time") >= split_ms)
    fine = _group_medians(train, ["region", "category", "type"], "g")
    coarse = _group_medians(train, ["category", "type"], "c")
    overall = train.agg(F.percentile_approx("lp", 0.5, 10000).alias("lp"),
                        F.percentile_approx("la", 0.5, 10000).alias("la")).first()

    def features(df: DataFrame) -> DataFrame:
        df = df.join(fine, ["region", "category", "type"], "left") \
               .join(coarse, ["category", "type"], "left")
        base_lp = F.coalesce("g_lp", "c_lp", F.lit(overall.lp))
        base_la = F.coalesce("g_la", "c_la", F.lit(overall.la))
        has_area = F.col("la").isNotNull() & base_la.isNotNull()
        return (df.where(base_lp.isNotNull())
                .withColumn("base_lp", base_lp)
                .withColumn("area_dev", F.when(has_area, F.col("la") - base_la).otherwise(0.0))
                .withColumn("no_area", F.when(has_area, 0.0).otherwise(1.0)))

    assembler = VectorAssembler(inputCols=["base_lp", "area_dev", "no_area"], outputCol="x")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="x", labelCol="lp",
                                                         predictionCol="lp_hat")]) \
        .fit(features(train))
    scored = model.transform(features(test))
    return scored.select("list_id", "price", F.exp("lp_hat").alias("predicted_price")) \
        .where(F.col("predicted_price") > 0)


def company_ad_classifier(flat: DataFrame, split_ms: int = SPLIT_MS) -> DataFrame:
    """``list_id, label, p_company`` for current listings posted at or after ``split_ms``,
    scored by a model fitted on those posted before."""
    snap = (serving_snapshot(flat.drop("body"))
            .where(F.col("company_ad").isNotNull() & F.col("list_time").isNotNull())
            .withColumn("phone_key", strip_whitespace(F.col("phone")))
            .withColumn("text", F.lower(nfc(F.concat_ws(" ", F.col("account_name"),
                                                        F.col("subject"))))))
    train = snap.where(F.col("list_time") < split_ms)
    test = snap.where(F.col("list_time") >= split_ms)
    phone_load = (train.where(F.col("phone_key").isNotNull()).groupBy("phone_key")
                  .agg(F.log1p(F.count(F.lit(1))).alias("phone_load")))

    def features(df: DataFrame) -> DataFrame:
        return (df.join(phone_load, "phone_key", "left")
                .withColumn("phone_load", F.coalesce("phone_load", F.lit(0.0)))
                .withColumn("y", F.col("company_ad").cast("double")))

    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{Nd}]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf", "phone_load"], outputCol="x"),
        LogisticRegression(featuresCol="x", labelCol="y", regParam=0.01, maxIter=50),
    ])
    model = pipeline.fit(features(train))
    scored = model.transform(features(test))
    return scored.select("list_id", F.col("company_ad").alias("label"),
                         vector_to_array("probability")[1].alias("p_company"))
