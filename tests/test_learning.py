"""Learning jobs: held-out accuracy on made-up rows with a known signal, and
valid output on the catalog tables."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from ludex.plans import learning
from ludex.sources import Catalog


def test_genre_classifier_beats_majority_on_signal(spark):
    # Made-up summaries: each genre has its own words, plus shared noise words.
    rnd = random.Random(3)
    words = {"1": ["sword", "dragon", "quest"], "2": ["race", "engine", "track"],
             "3": ["puzzle", "tiles", "logic"]}
    noise = ["the", "brave", "world", "night", "story", "light"]
    rows = []
    for i in range(600):
        genre = rnd.choice("1112223")
        text = " ".join(rnd.choices(words[genre], k=3) + rnd.choices(noise, k=4))
        rows.append((i, genre, text))
    df = spark.createDataFrame(rows, "game_id BIGINT, genre STRING, summary STRING")
    train, test = df.where("game_id < 450"), df.where("game_id >= 450")
    model = learning.fit_genre_classifier(train)
    top = learning.suggest_genres(model, test.select("game_id", "summary"), top=1)
    hits = (top.join(test, "game_id")
            .where(F.col("genre_id") == F.col("genre").cast("bigint")).count())
    majority = test.groupBy("genre").count().agg(F.max("count")).first()[0]
    assert hits > majority
    assert hits >= 0.9 * test.count()


def test_rating_model_learns_signal(spark):
    # Made-up games whose total rating grows with their visits score.
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        visits = rnd.uniform(0, 4)
        rows.append((i, 40.0 + 10.0 * visits + rnd.gauss(0, 1), visits))
    df = spark.createDataFrame(rows, "game_id BIGINT, total_rating DOUBLE, f_visits DOUBLE")
    df = df.withColumn("tags", F.array(F.lit("g1")))
    fitted = learning.fit_rating_model(df)
    assert fitted.rmse < 0.3 * fitted.baseline_rmse


def test_learning_jobs_on_catalog(spark):
    cat = Catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    preds = learning.rating_predictor_of(cat)
    unrated = learning.game_features(cat).where(F.col("total_rating").isNull()).count()
    assert preds.count() == unrated
    assert preds.where(F.col("predicted_total_rating").isNull()).count() == 0
    clusters = learning.game_clusters_of(cat, k=4)
    assert clusters.count() == learning.game_features(cat).count()
    assert {r["cluster"] for r in clusters.collect()} <= {0, 1, 2, 3}
    suggestions = learning.genre_classifier_of(cat)
    probs = [r["probability"] for r in suggestions.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
