"""Forecasting the direction of a coin's next price move from its history and sentiment.

Each snapshot row becomes one example: its last three returns, the provider's
24-hour change, the hour of day and the sentiment score in force at the fetch;
the label is whether the coin's next snapshot is priced higher. A logistic
regression (Spark MLlib, trained with distributed aggregation) is fitted on the
earlier part of the history and scored on the later part, so the reported
accuracy is out of sample and in time order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.sequence import DEFAULT_BLOCK_ROWS, asof_latest, blocked_window, day_bucket, with_sequence

FEATURES = ["ret_1", "ret_2", "ret_3", "change_24h", "hour", "sentiment", "has_sentiment"]


def move_examples(rows: DataFrame, sentiment_rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One example per snapshot row that has a next snapshot: features and ``label``.

    ``rows`` are snapshot rows; ``sentiment_rows`` are cleaned sentiment rows.
    Returns use previous rows found in bounded blocks; the next row's price is
    joined by (coin, position + 1), so no per-coin partition is formed.
    """
    base = with_sequence(
        rows.select("coin_id", "fetch_timestamp", "current_price", "price_change_percentage_24h"),
        ["coin_id"], [F.col("fetch_timestamp")], day_bucket("fetch_timestamp"), "seq",
    )
    expanded, w = blocked_window(base, ["coin_id"], "seq", 4, block_rows)
    price = F.col("current_price")
    lags = expanded
    for i in range(1, 5):
        lags = lags.withColumn(f"_p{i}", F.lag(price, i).over(w))
    lags = lags.where(~F.col("_halo"))

    def ret(a, b):
        return F.try_divide(a, b) - F.lit(1.0)

    feats = lags.select(
        "coin_id", "fetch_timestamp", "seq", "current_price",
        ret(price, F.col("_p1")).alias("ret_1"),
        ret(F.col("_p1"), F.col("_p2")).alias("ret_2"),
        ret(F.col("_p2"), F.col("_p3")).alias("ret_3"),
        F.col("price_change_percentage_24h").alias("change_24h"),
        F.hour("fetch_timestamp").cast("double").alias("hour"),
    )
    nxt = base.select("coin_id", (F.col("seq") - 1).alias("seq"), F.col("current_price").alias("_next"))
    labelled = feats.join(nxt, ["coin_id", "seq"]).withColumn(
        "label", (F.col("_next") > F.col("current_price")).cast("double")
    )
    # The score in force at each fetch instant: an as-of match over distinct
    # instants (small), joined back to the examples by instant.
    instants = labelled.select("fetch_timestamp").distinct()
    readings = sentiment_rows.select(F.col("fetch_timestamp").alias("sent_at"), F.col("value").cast("double").alias("score"))
    scored = asof_latest(instants, readings, "fetch_timestamp", "sent_at", match="s").select(
        "fetch_timestamp", F.col("s.score").alias("sentiment")
    )
    out = labelled.join(scored, "fetch_timestamp", "left")
    return out.select(
        "coin_id", "fetch_timestamp", "label",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["ret_1", "ret_2", "ret_3", "change_24h", "hour"]],
        F.coalesce(F.col("sentiment"), F.lit(50.0)).alias("sentiment"),
        F.col("sentiment").isNotNull().cast("double").alias("has_sentiment"),
    )


def price_move_forecast(rows: DataFrame, sentiment_rows: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Fit on the earliest ``train_fraction`` of fetch time, score the rest.

    Returns one row: n_train, n_test, accuracy, baseline_accuracy (always
    predicting the majority class of the training data) and auc.
    """
    examples = move_examples(rows, sentiment_rows).checkpoint(eager=True)
    cut = examples.select(F.unix_micros("fetch_timestamp").cast("double").alias("t")).approxQuantile("t", [train_fraction], 0.001)[0]
    t = F.unix_micros("fetch_timestamp").cast("double")
    train = examples.where(t <= F.lit(cut))
    test = examples.where(t > F.lit(cut))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    majority = train.agg(F.avg("label")).first()[0]
    majority_label = 1.0 if (majority or 0.0) >= 0.5 else 0.0
    return scored.agg(
        F.lit(train.count()).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority_label)).cast("double")).alias("baseline_accuracy"),
        F.lit(auc).alias("auc"),
    )
