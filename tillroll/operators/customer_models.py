"""Customer segments and the chance that a customer buys again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import week_ending
from tillroll.session import stored


def customer_activity(dated: DataFrame, as_of: date) -> DataFrame:
    """Weeks since the last purchase, weeks with purchases and revenue of each customer up to week ``as_of``."""
    weeks = dated.withColumn("_week", week_ending("invoice_date")).where(F.col("_week") <= F.lit(as_of))
    return weeks.groupBy("customer_id").agg(
        F.floor(F.datediff(F.lit(as_of), F.max("_week")) / 7).cast("int").alias("recency_weeks"),
        F.count_distinct("_week").alias("week_count"), F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"))


def segments(activity: DataFrame, k: int, starts: int = 8) -> DataFrame:
    """Group customers by k-means over scaled logarithms, best of several starts, richest segment first.

    Customers with equal figures are one weighted point, so the fit reads each
    different point once.
    """
    activity = stored(activity, "customer-activity")
    measures = {"_recency": F.log1p("recency_weeks"), "_weeks": F.log("week_count"),
                "_revenue": F.log1p(F.coalesce(F.col("total_revenue"), F.lit(0)).cast("double"))}
    logs = activity.withColumns(measures)
    spread = logs.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in measures for f in (F.avg, F.stddev_pop)]).first()
    if spread["_recency_avg"] is None:
        return activity.withColumn("segment", F.lit(None).cast("int"))
    scaled = logs.withColumns({
        c: (F.col(c) - spread[f"{c}_avg"]) / spread[f"{c}_stddev_pop"] if spread[f"{c}_stddev_pop"] > 1e-12 else F.lit(0.0)
        for c in measures})
    points = stored(scaled.groupBy(*measures).agg(F.count(F.lit(1)).cast("double").alias("_customers")), "customer-points")
    vectors = VectorAssembler(inputCols=list(measures), outputCol="_point")
    training = vectors.transform(points).cache()
    fits = [KMeans(k=k, seed=seed, maxIter=300, tol=1e-7, featuresCol="_point", predictionCol="_cluster",
                   weightCol="_customers", initMode="random" if seed % 2 else "k-means||").fit(training)
            for seed in range(starts)]
    training.unpersist()
    best = max(fits, key=lambda fit: (sum(size > 0 for size in fit.summary.clusterSizes), -fit.summary.trainingCost))
    placed = best.transform(vectors.transform(scaled))
    by_value = placed.groupBy("_cluster").agg(F.avg("total_revenue").alias("_mean"))  # one row per segment
    numbered = by_value.select("_cluster", F.row_number().over(Window.orderBy(F.desc("_mean"), "_cluster")).alias("segment"))
    return placed.join(F.broadcast(numbered), "_cluster").select(*activity.columns, "segment")


def repurchase_chances(purchases: DataFrame, cutoff: date, horizon: int = 105, lessons: int = 4) -> DataFrame:
    """The chance that each customer buys within ``horizon`` days after ``cutoff``.

    The model learns from earlier cutoffs, ``horizon`` days apart, whose outcomes
    were known by ``cutoff``.  Together they cover a year, so that no season
    decides alone.  ``purchases`` has customer_id, invoice and invoice_date.
    """
    cutoffs = [cutoff - timedelta(horizon * i) for i in range(lessons + 1)]
    day, limit = F.col("invoice_date"), F.col("_cutoff")
    past, recent = day <= limit, (day <= limit) & (day > F.date_sub(limit, horizon))
    states = (purchases.distinct().withColumn("_cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
              .where(day <= F.date_add(limit, horizon)).groupBy("customer_id", "_cutoff").agg(
                  F.count_distinct(F.when(past, F.col("invoice"))).alias("invoice_count"),
                  F.max(F.when(past, day)).alias("last_purchase"), F.min(day).alias("_first"),
                  F.count_distinct(F.when(recent, day)).alias("_recent_days"), F.max(~past).alias("bought_again"))
              .where("last_purchase IS NOT NULL"))
    silent, known = F.datediff(limit, "last_purchase"), F.datediff(limit, "_first")
    features = {"_silent": F.log1p(silent), "_known": F.log1p(known), "_invoices": F.log1p("invoice_count"),
                "_recent": F.log1p("_recent_days"), "_rate": F.col("invoice_count") / (known + horizon)}
    rows = stored(states.withColumns(features).withColumn("_label", F.col("bought_again").cast("double")), "customer-states")
    rows = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    past_rows, now = rows.where(limit < F.lit(cutoff)), rows.where(limit == F.lit(cutoff))
    if past_rows.isEmpty():  # nothing to learn from
        chances = now.withColumn("probability", F.lit(0.5))
    else:
        model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-3,
                                   probabilityCol="_chances").fit(past_rows)
        chances = model.transform(now).withColumn("probability", vector_to_array("_chances")[1])
    return chances.select("customer_id", "invoice_count", "last_purchase", "bought_again", "probability")
