"""Learned models over the message stream: rate prediction and audience segments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.common import messages
from rillet.plans.enrichment import enrich_messages
from rillet.session import work_path

DAY_MS = 86_400_000
# Shrinkage of per-user and per-(user, subject) deviations toward zero: a
# user with k messages keeps k / (k + SHRINK) of their observed deviation.
SHRINK = 20.0
FEATURES = ["subject_mean", "user_dev", "user_subject_dev", "rank_known", "rank"]


def _day_ms(day: str) -> int:
    d = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp() * 1000)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them back, so that later steps don't compute them again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fit_encodings(train: DataFrame) -> dict[str, DataFrame]:
    """Target encodings from training rows: subject means and shrunk user deviations.

    A deviation is measured against the subject mean, so a user who writes on
    low-rated subjects is not mistaken for a harsh rater. The rows are only read to
    add up each user's rates per subject; all encodings follow from those sums.
    """
    sums = train.groupBy("user_id", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rate").cast("long")).alias("s")
    )
    overall = sums.agg((F.sum("s") / F.sum("n")).alias("overall"))
    subj = sums.groupBy("subject").agg((F.sum("s") / F.sum("n")).alias("subject_mean"))
    resid = sums.join(subj, "subject").withColumn("r", F.col("s") - F.col("n") * F.col("subject_mean"))
    user = resid.groupBy("user_id").agg((F.sum("r") / (F.sum("n") + F.lit(SHRINK))).alias("user_dev"))
    pair = resid.join(user, "user_id").select(
        "user_id",
        "subject",
        ((F.col("r") - F.col("n") * F.col("user_dev")) / (F.col("n") + F.lit(SHRINK))).alias("user_subject_dev"),
    )
    return {"overall": overall, "subject": subj, "user": user, "pair": pair}


def apply_encodings(rows: DataFrame, enc: dict[str, DataFrame]) -> DataFrame:
    overall = enc["overall"].first()[0]
    return (
        rows.join(enc["subject"], "subject", "left")
        .join(enc["user"], "user_id", "left")
        .join(enc["pair"], ["user_id", "subject"], "left")
        .select(
            "*",
            F.coalesce(F.col("subject_mean"), F.lit(overall)).alias("_sm"),
        )
        .withColumn("subject_mean", F.col("_sm"))
        .drop("_sm")
        .fillna(0.0, ["user_dev", "user_subject_dev"])
        .withColumn("rank_known", F.col("profile_rank").isNotNull().cast("double"))
        .withColumn("rank", F.coalesce(F.col("profile_rank"), F.lit(0)).cast("double"))
    )


def rate_prediction(
    spark: SparkSession, tables_dir: str, test_day: str = "2026-03-08", model_dir: str | None = None
) -> DataFrame:
    """Predict each test-day message's rate from author, subject and profile at posting.

    Training rows are messages (rate 0 to 9) with payload time before
    ``test_day``; test rows fall on that UTC day. Encodings are fitted on
    all training days but the last, and a linear model that weighs them is
    fitted on the last training day, so the model learns how far to trust
    each encoding on unseen data. Scoring uses encodings from all training
    days. The fitted model and encodings are saved to ``model_dir``. The enriched
    messages and both sets of encodings are stored once, as several steps read them.
    """
    start = _day_ms(test_day)
    work = work_path(spark, "rate_prediction", unique=True)
    enriched = enrich_messages(spark, tables_dir).filter(F.col("rate").between(0, 9) & (F.col("time") < start + DAY_MS))
    rows = stored(
        enriched.select("partition", "offset", "user_id", "subject", "rate", "time", "profile_rank"), f"{work}/messages"
    )
    train = rows.filter(F.col("time") < start)
    test = rows.filter(F.col("time") >= start).drop("rate")
    fit_day = start - DAY_MS
    early, late = train.filter(F.col("time") < fit_day), train.filter(F.col("time") >= fit_day)

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0)
    early_enc = {name: stored(df, f"{work}/early/{name}") for name, df in fit_encodings(early).items()}
    fit_rows = apply_encodings(late, early_enc).withColumn("label", F.col("rate").cast("double"))
    model = Pipeline(stages=[assembler, lr]).fit(fit_rows.select(*FEATURES, "label"))

    path = model_dir or work_path(spark, "models", "rate_prediction", unique=True)
    save_model(model, fit_encodings(train), path)
    scored = model.transform(apply_encodings(test, load_encodings(spark, path)))
    return scored.select(
        "partition", "offset", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(9.0)).alias("predicted_rate")
    )


def save_model(model: PipelineModel, enc: dict[str, DataFrame], path: str) -> None:
    """Save the fitted pipeline and its encoding tables under one folder."""
    model.write().save(f"{path}/pipeline")
    for name, df in enc.items():
        df.write.parquet(f"{path}/encodings/{name}")


def load_encodings(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{path}/encodings/{n}") for n in ("overall", "subject", "user", "pair")}


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict[str, DataFrame]]:
    return PipelineModel.load(f"{path}/pipeline"), load_encodings(spark, path)


CLUSTERS = 8


@F.udf(VectorUDT())
def _sparse(size, idx, vals):
    order = sorted(range(len(idx)), key=lambda i: idx[i])
    return SparseVector(size, [idx[i] for i in order], [vals[i] for i in order])


def user_taste_clusters(spark: SparkSession, tables_dir: str, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Cluster users by the mix of subjects they write about and the rates they give.

    Each user becomes a sparse vector: the share of their messages on each
    subject, plus their mean rate scaled to the same range; KMeans groups
    the vectors. Messages are first reduced to (user, subject) counts, so a
    user's row holds at most one entry per subject however much they write. The
    counts and the vectors are stored once, as several steps read them.
    """
    work = work_path(spark, "user_taste_clusters", unique=True)
    m = messages(spark, tables_dir, columns=["user_id", "subject", "rate"])
    counts = m.groupBy("user_id", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rate").cast("long")).alias("s")
    )
    pair = stored(counts, f"{work}/counts")
    subjects = pair.select("subject").distinct()
    index = subjects.withColumn("idx", F.row_number().over(Window.orderBy("subject")) - 1)
    size = index.agg(F.count(F.lit(1))).first()[0] + 1
    per_user = (
        pair.join(index, "subject")
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("messages"),
            (F.sum("s") / F.sum("n")).alias("mean_rate"),
            F.collect_list(F.struct("idx", "n")).alias("mix"),
            F.max_by("subject", "n").alias("top_subject"),
        )
    )
    idx = F.concat(F.transform("mix", lambda x: x["idx"]), F.array(F.lit(size - 1)))
    vals = F.concat(
        F.transform("mix", lambda x: x["n"] / F.col("messages")), F.array(F.col("mean_rate") / F.lit(9.0))
    )
    vectors = stored(per_user.withColumn("features", _sparse(F.lit(size), idx, vals)).drop("mix"), f"{work}/vectors")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        "user_id", F.col("cluster").cast("int"), "messages", "mean_rate", "top_subject"
    )
