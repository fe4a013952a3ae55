"""Learn the English overall raw bot score from author profiles (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksift.operators.scores import earliest_attempt

FEATURES = ("log_followers", "log_friends", "log_statuses", "log_posts",
            "verified_flag", "default_image_flag")
LABEL = "label"


def profile_features(profiles: DataFrame) -> DataFrame:
    """Numeric features of an author profile (``latest_author_profiles`` rows)."""
    def log1p(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double"))
    return profiles.select(
        "user_id",
        log1p("followers_count").alias("log_followers"),
        log1p("friends_count").alias("log_friends"),
        log1p("statuses_count").alias("log_statuses"),
        log1p("posts").alias("log_posts"),
        F.coalesce(F.col("verified").cast("double"), F.lit(0.0)).alias("verified_flag"),
        F.coalesce(F.col("default_profile_image").cast("double"), F.lit(0.0))
        .alias("default_image_flag"))


def score_labels(attempts: DataFrame) -> DataFrame:
    """Each author's ``raw_scores.english.overall`` from its earliest successful attempt."""
    value = F.col("response.raw_scores.english.overall")
    ok = attempts.filter(F.col("error").isNull() & value.isNotNull())
    return earliest_attempt(ok).select("user_id", value.alias(LABEL))


def fit_score_model(training: DataFrame) -> PipelineModel:
    """A linear model on the profile features, fitted by distributed least squares.

    The profile signal is weak (follower counts and the default image carry
    most of it); on held-out authors a linear fit beats both the training
    mean and boosted trees, which overfit it.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features",
                                handleInvalid="keep")
    linear = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0)
    return Pipeline(stages=[assembler, linear]).fit(training)


def predict_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``user_id`` and the prediction clipped to [0, 1]."""
    pred = model.transform(features)
    return pred.select("user_id", F.least(F.greatest(F.col("prediction"), F.lit(0.0)),
                                          F.lit(1.0)).alias("predicted"))


def bot_score_model(profiles: DataFrame, attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Train on labelled authors, predict for pending accounts that have a profile."""
    feats = profile_features(profiles)
    model = fit_score_model(feats.join(score_labels(attempts), "user_id"))
    targets = feats.join(accounts.filter(F.col("id_str").isNull()).select("user_id"),
                         "user_id", "left_semi")
    return predict_scores(model, targets)
