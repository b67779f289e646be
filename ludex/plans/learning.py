"""Learning jobs on the catalog with Spark ML.

* :func:`rating_predictor_of` learns a game's total rating from its
  popularity scores, vote counts, hypes, genres and platforms, and predicts
  it for games that have none yet.
* :func:`genre_classifier_of` learns genres from summary text (TF-IDF and a
  multinomial logistic regression trained on one row per game and genre) and
  suggests the most likely genres for games without any.
* :func:`game_clusters_of` groups games by genre, platform, rating and
  popularity profile with k-means.

Features are built with DataFrame operations and Spark ML transformers; the
models train distributed, and nothing is collected but the fitted models.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator, RegressionEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.plans.models import SITE_SCORE_COLUMNS, STORE_SCORE_COLUMNS, popularity_scores_of
from ludex.plans.summaries import current_games, genre_members, platform_members
from ludex.sources.catalog import GENRES, Catalog

SCORE_COLUMNS = STORE_SCORE_COLUMNS + SITE_SCORE_COLUMNS
COUNT_COLUMNS = ["rating_count", "total_rating_count", "aggregated_rating_count", "hypes"]
SEED = 7


def game_features(cat: Catalog) -> DataFrame:
    """One row per current game: numeric features (log-scaled counts and
    scores, with presence flags) and its known genre and platform tokens."""
    games = current_games(cat)
    tokens = (genre_members(cat, games).select("game_id", F.concat(F.lit("g"), "genre_id")
                                               .alias("t"))
              .unionByName(platform_members(cat, games)
                           .select("game_id", F.concat(F.lit("p"), "platform_id").alias("t")))
              .groupBy("game_id").agg(F.collect_set("t").alias("tags")))
    scores = popularity_scores_of(cat).withColumnRenamed("game_id", "id")
    base = games.join(scores, "id", "left").join(
        tokens.withColumnRenamed("game_id", "id"), "id", "left")
    numeric = []
    for c in SCORE_COLUMNS + COUNT_COLUMNS:
        numeric += [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)),
                                       F.lit(0.0))).alias(f"f_{c}"),
                    F.col(c).isNotNull().cast("double").alias(f"has_{c}")]
    return base.select(
        F.col("id").alias("game_id"), "rating", "total_rating", "summary",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), *numeric)


def _numeric_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_") or c.startswith("has_")]


# -- total rating ----------------------------------------------------------------------
@dataclass
class RatingModel:
    model: PipelineModel
    rmse: float | None
    baseline_rmse: float | None


def fit_rating_model(features: DataFrame, holdout: float = 0.2) -> RatingModel:
    """Fit on games with a total rating, choosing the regularisation on a
    validation split of the training games; report held-out RMSE against
    always predicting the training mean."""
    labelled = features.where(F.col("total_rating").isNotNull())
    train, test = labelled.randomSplit([1 - holdout, holdout], seed=SEED)
    regression = LinearRegression(featuresCol="features", labelCol="total_rating",
                                  elasticNetParam=0.0)
    evaluator = RegressionEvaluator(labelCol="total_rating", predictionCol="prediction")
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.1, 10.0, 1000.0]).build()
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="tags", outputCol="tag_vec", binary=True, minDF=1.0),
        VectorAssembler(inputCols=[*_numeric_names(features), "tag_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        TrainValidationSplit(estimator=regression, estimatorParamMaps=grid, evaluator=evaluator,
                             trainRatio=0.8, seed=SEED),
    ])
    model = pipeline.fit(train)
    rmse = baseline = None
    if test.limit(1).count():
        rmse = evaluator.evaluate(model.transform(test))
        mean = train.agg(F.avg("total_rating")).first()[0]
        baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))
    return RatingModel(model, rmse, baseline)


def rating_predictor_of(cat: Catalog) -> DataFrame:
    features = game_features(cat).persist()
    fitted = fit_rating_model(features)
    unrated = features.where(F.col("total_rating").isNull())
    return (fitted.model.transform(unrated)
            .select("game_id", F.col("prediction").alias("predicted_total_rating")))


# -- genres from summaries ---------------------------------------------------------------
def text_stages():
    return [RegexTokenizer(inputCol="summary", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                           toLowercase=True),
            StopWordsRemover(inputCol="words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2)]


@dataclass
class GenreModel:
    model: PipelineModel
    labels: list[str]


def fit_genre_classifier(labelled: DataFrame) -> GenreModel:
    """``labelled``: one row per (game, genre) with ``summary``."""
    indexer = StringIndexer(inputCol="genre", outputCol="label").fit(labelled)
    rows = indexer.transform(labelled.withColumn("summary", F.coalesce("summary", F.lit(""))))
    rows.persist()
    try:
        model = Pipeline(stages=[
            *text_stages(),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=20,
                               regParam=0.01),
        ]).fit(rows)
    finally:
        rows.unpersist()
    return GenreModel(model, list(indexer.labels))


def suggest_genres(fitted: GenreModel, games: DataFrame, top: int = 3) -> DataFrame:
    """Top ``top`` genres per game with their probabilities."""
    scored = fitted.model.transform(
        games.withColumn("summary", F.coalesce("summary", F.lit("")))).select(
        "game_id", vector_to_array("probability").alias("p"))
    ranked = scored.select("game_id", F.posexplode("p").alias("i", "probability"))
    names = games.sparkSession.createDataFrame(list(enumerate(fitted.labels)),
                                               "i INT, genre STRING")
    # Each window holds one game's genre probabilities: as many rows as genres.
    w = Window.partitionBy("game_id").orderBy(F.col("probability").desc(), F.col("i"))
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "i")
            .select("game_id", "rank", F.col("genre").cast("bigint").alias("genre_id"),
                    "probability"))


def genre_training_rows(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    games = (current_games(cat).where(F.col("summary").isNotNull())
             .withColumn("summary", F.coalesce("summary", F.lit(""))))
    members = genre_members(cat, games)
    labelled = (members.join(games.select(F.col("id").alias("game_id"), "summary"), "game_id")
                .select("game_id", F.col("genre_id").cast("string").alias("genre"), "summary"))
    unlabelled = (games.select(F.col("id").alias("game_id"), "summary")
                  .join(members.select("game_id").distinct(), "game_id", "left_anti"))
    return labelled, unlabelled


def genre_classifier_of(cat: Catalog, top: int = 3) -> DataFrame:
    labelled, unlabelled = genre_training_rows(cat)
    model = fit_genre_classifier(labelled)
    names = cat.lookup(GENRES).select(F.col("id").alias("genre_id"),
                                      F.col("name").alias("genre_name"))
    return suggest_genres(model, unlabelled, top).join(names, "genre_id", "left").select(
        "game_id", "rank", "genre_id", "genre_name", "probability")


# -- clusters ----------------------------------------------------------------------------
def fit_clusters(features: DataFrame, k: int = 8) -> tuple[PipelineModel, float]:
    rated = features.withColumn("f_rating", F.coalesce(F.col("rating"), F.lit(0.0)) / 100) \
        .withColumn("has_rating", F.col("rating").isNotNull().cast("double"))
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="tags", outputCol="tag_vec", binary=True),
        VectorAssembler(inputCols=[*_numeric_names(rated), "tag_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=30),
    ])
    model = pipeline.fit(rated)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster") \
        .evaluate(model.transform(rated))
    return model, silhouette


def game_clusters_of(cat: Catalog, k: int = 8) -> DataFrame:
    features = game_features(cat).persist()
    model, _ = fit_clusters(features, k)
    rated = features.withColumn("f_rating", F.coalesce(F.col("rating"), F.lit(0.0)) / 100) \
        .withColumn("has_rating", F.col("rating").isNotNull().cast("double"))
    return model.transform(rated).select("game_id", F.col("cluster").cast("int"))


# -- queries over a catalog folder ------------------------------------------------------
def rating_predictor(spark: SparkSession, root: str) -> DataFrame:
    return rating_predictor_of(Catalog(spark, root))


def genre_from_summary_classifier(spark: SparkSession, root: str) -> DataFrame:
    return genre_classifier_of(Catalog(spark, root))


def game_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return game_clusters_of(Catalog(spark, root), k)
