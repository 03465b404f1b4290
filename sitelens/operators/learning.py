"""Models trained with Spark ML: an engaged-session classifier and page themes.

Categories (sources, landing pages) are never indexed into a vocabulary on the
driver: the classifier encodes them by aggregates joined back by key, and
titles are hashed into a fixed number of term buckets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (IDF, ElementwiseProduct, HashingTF, Normalizer, RegexTokenizer,
                                StandardScaler, StopWordsRemover, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators import hits as H
from sitelens.session import shared_dir


def session_features(hits: DataFrame) -> DataFrame:
    """Per session, what its hits show: counts, first-hit hour and weekday,
    source, medium, device and landing page, plus the engaged label. The
    label's own fields (engagement flag and durations) are never features."""
    c = F.col
    h = H.unique_hits(hits, ["ts", "session_id", "eventName", "pagePath", "landingPage",
                             "sessionSource", "sessionMedium", "deviceCategory",
                             "session_engaged"])
    s = h.groupBy("session_id").agg(
        F.min("ts").alias("first_ts"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if(H.is_page_view(c("eventName"))).alias("page_views"),
        F.count_distinct("pagePath").alias("pages"),
        F.min("sessionSource").alias("source"),
        F.min("sessionMedium").alias("medium"),
        F.min("deviceCategory").alias("device"),
        F.min("landingPage").alias("landing"),
        F.max(F.coalesce(c("session_engaged"), F.lit(False))).alias("engaged"),
    )
    return s.select(
        "session_id", "first_ts", "engaged",
        F.log1p("hits").alias("log_hits"), F.log1p("page_views").alias("log_views"),
        F.log1p("pages").alias("log_pages"),
        (c("hits") - c("page_views")).alias("other_hits"),
        F.hour("first_ts").alias("hour"), F.weekday("first_ts").alias("weekday"),
        *[F.coalesce(c(k), F.lit("(none)")).alias(k)
          for k in ("source", "medium", "device", "landing")],
    )


CATEGORICAL = ("source", "medium", "device", "landing")
NUMERIC = ("log_hits", "log_views", "log_pages", "other_hits", "hour", "weekday")


FOLDS = 5
NOT_TRAINED = -1  # fold of the rows to score


def target_encode(rows: DataFrame, column: str, prior: float,
                  strength: float = 20.0) -> DataFrame:
    """Add ``<column>_rate``, the smoothed engagement rate of a row's category.

    (engaged + strength * prior) / (sessions + strength), over the training
    rows of all folds but the row's own, so that no row sees its own label; a
    category unseen there gets the prior. The per-category table is an
    aggregate joined back by key.
    """
    c = F.col

    def rate(engaged, sessions):
        return ((engaged + strength * prior) / (sessions + strength)).alias(f"{column}_rate")

    by_fold = rows.filter(c("fold") != NOT_TRAINED).groupBy(column, "fold").agg(
        F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
    every = by_fold.groupBy(column).agg(F.sum("_s").alias("_all_s"), F.sum("_n").alias("_all_n"))
    rates = (by_fold.join(every, column)
             .select(column, "fold", rate(c("_all_s") - c("_s"), c("_all_n") - c("_n")))
             .unionByName(every.select(column, F.lit(NOT_TRAINED).cast("long").alias("fold"),
                                       rate(c("_all_s"), c("_all_n")))))
    return rows.join(rates, [column, "fold"], "left").fillna({f"{column}_rate": prior})


def engaged_session_classifier(hits: DataFrame, cutoff: str = "2025-03-01",
                               trees: int = 20, depth: int = 5) -> DataFrame:
    """Gradient-boosted trees trained on sessions starting before ``cutoff``;
    returns every later session with its label and predicted probability.

    Inputs are the session's counts, first-hit hour and weekday, and its
    source, medium, device and landing page, each category encoded by its
    smoothed engagement rate among training sessions.
    """
    c = F.col
    before = c("first_ts") < F.lit(cutoff).cast("timestamp_ntz")
    fold = F.when(before, F.pmod(F.xxhash64("session_id"), F.lit(FOLDS))).otherwise(NOT_TRAINED)
    shared_dir(hits.sparkSession)
    # written once: the encodings, the training and the scoring all read them
    rows = (session_features(hits).withColumn("label", c("engaged").cast("double"))
            .withColumn("fold", fold.cast("long")).checkpoint())
    trained = c("fold") != NOT_TRAINED
    prior = rows.filter(trained).agg(F.avg("label")).collect()[0][0] or 0.0
    for column in CATEGORICAL:
        rows = target_encode(rows, column, prior)
    train, score = rows.filter(trained), rows.filter(~trained)
    inputs = list(NUMERIC) + [f"{k}_rate" for k in CATEGORICAL]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    gbt = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.1, seed=11)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    return model.transform(score).select(
        "session_id", "engaged", vector_to_array("probability")[1].alias("probability"))


TRAFFIC_WEIGHT = 0.05  # of one standard deviation, against a title of length one


def page_profiles(hits: DataFrame) -> DataFrame:
    """Per viewed page: its most common title, page views, sessions and mean
    engagement seconds per view."""
    c = F.col
    views = (H.unique_hits(hits, ["session_id", "eventName", "pagePath", "pageTitle",
                                  "engagement_seconds"])
             .filter(H.is_page_view(c("eventName")) & c("pagePath").isNotNull()))
    return views.groupBy("pagePath").agg(
        F.mode("pageTitle", deterministic=True).alias("pageTitle"),
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.avg("engagement_seconds"), F.lit(0.0)).alias("avg_engagement_seconds"),
    )


def page_topic_clusters(hits: DataFrame, themes: int = 8, seed: int = 7) -> DataFrame:
    """Group pages into themes with k-means over their titles and traffic.

    A title's terms count once each, weighted by rarity and scaled to length
    one, so a title stuffed with keywords weighs as much as a short one. The
    traffic profile (log views, log sessions, engagement), scaled to its
    spread, only decides between themes that fit a title alike.
    """
    c = F.col
    pages = page_profiles(hits).withColumn("title", F.coalesce(c("pageTitle"), F.lit("")))
    pages = pages.select("*", F.log1p("page_views").alias("lv"), F.log1p("sessions").alias("ls"),
                         F.log1p("avg_engagement_seconds").alias("le"))
    stages = [
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       minTokenLength=2),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 12, binary=True),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="topic"),
        VectorAssembler(inputCols=["lv", "ls", "le"], outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="spread", withMean=True),
        ElementwiseProduct(inputCol="spread", outputCol="traffic",
                           scalingVec=Vectors.dense([TRAFFIC_WEIGHT] * 3)),
        VectorAssembler(inputCols=["topic", "traffic"], outputCol="features"),
        KMeans(k=themes, seed=seed, featuresCol="features", predictionCol="theme"),
    ]
    model = Pipeline(stages=stages).fit(pages)
    return model.transform(pages).select("pagePath", "pageTitle", "theme", "page_views",
                                         "sessions", "avg_engagement_seconds")
