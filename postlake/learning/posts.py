"""Upvote and community prediction models, using a time-based train/test split."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    transform,
    when,
)

from postlake.functions.calendar import utc_hour
from postlake.functions.names import prefixed_name
from postlake.functions.text import TERM_BUCKETS, hashed_term, tokenize_unicode
from postlake.learning.splits import HOLD_OUT_FROM
from postlake.operators.columns import single_row_df
from postlake.operators.joins import Lookup, lookup_join
from postlake.operators.posts import is_dated, merge_duplicates
from postlake.schemas import POST_KEY
from postlake.sources.datasets import load
from postlake.workspace import materialize_with_metrics, new_output_path

log = logging.getLogger(__name__)

# Vote model factors, in fitting order, with their shrinkage. Each level's effect is shrunk towards
# zero as if the level had this many extra posts with a residual of zero.
VOTE_FACTORS = {"subreddit": 1.0, "post_type": 10.0, "hour": 50.0}

WORD_SMOOTHING = 0.1


def _with_vote_factors(posts: DataFrame) -> DataFrame:
    factors = {
        "post_type": coalesce("type", lit("")),
        "hour": utc_hour(col("date_iso")),
    }
    return posts.withColumns(factors)


def _add_effects(scored: DataFrame, effects: Lookup) -> DataFrame:
    predicted = col("predicted") + coalesce("effect", lit(0.0))
    return (
        effects.join(scored, "left").withColumn("predicted", predicted).drop("effect")
    )


def run_vote_model(
    posts: DataFrame, model_path: str, holdout_start: int = HOLD_OUT_FROM
) -> DataFrame:
    """Fit log upvotes as a mean plus community, type and hour effects, and score every post.

    The model is saved to a new directory as one small table per factor, so it scales with the
    number of communities without being collected on one node. Unseen levels have no effect.
    """
    held_out = col("held_out")
    residual = col("log_upvotes") - col("predicted")
    valid_posts = merge_duplicates(posts).filter(
        col("upvotes").isNotNull() & is_dated()
    )
    examples, metrics = materialize_with_metrics(
        _with_vote_factors(valid_posts).select(
            "id",
            *VOTE_FACTORS,
            (col("date_iso") >= holdout_start).alias("held_out"),
            log1p(greatest("upvotes", lit(0))).alias("log_upvotes"),
        ),
        mean=coalesce(avg(when(~held_out, col("log_upvotes"))), lit(0.0)),
    )
    mean = lit(metrics["mean"])
    single_row_df(posts.sparkSession, mean=mean).write.parquet(f"{model_path}/mean")

    scored = examples.withColumn("predicted", mean)
    for factor, shrinkage in VOTE_FACTORS.items():
        effect = (F.sum(residual) / (count("*") + shrinkage)).alias("effect")
        level_effects = scored.filter(~held_out).groupBy(factor).agg(effect)
        scored = _add_effects(
            scored, Lookup(level_effects, [factor], f"{model_path}/{factor}")
        )
    return scored.select(*POST_KEY, "held_out", "log_upvotes", "predicted")


def apply_vote_model(posts: DataFrame, model_path: str) -> DataFrame:
    """Score posts with a saved model, adding the estimated ``log1p(upvotes)`` as ``predicted``."""
    read_parquet = posts.sparkSession.read.parquet
    mean = read_parquet(f"{model_path}/mean").first().mean
    scored = _with_vote_factors(posts).withColumn("predicted", lit(mean))
    for factor in VOTE_FACTORS:
        scored = _add_effects(
            scored, Lookup(read_parquet(f"{model_path}/{factor}"), [factor])
        )
    return scored.select(*posts.columns, "predicted")


def with_title_words(posts: DataFrame) -> DataFrame:
    """Add ``words``, the hashed title tokens used as input to the community model.

    An empty token is appended to every title so that the vocabulary is never empty.
    """
    words = array_append(tokenize_unicode(col("title")), "")
    return posts.withColumn("words", transform(words, hashed_term))


def _fit_community_model(train_df: DataFrame) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="subreddit", outputCol="label"),
        CountVectorizer(
            inputCol="words", outputCol="features", binary=True, vocabSize=TERM_BUCKETS
        ),
        NaiveBayes(smoothing=WORD_SMOOTHING, probabilityCol="", rawPredictionCol=""),
    ]
    indexer, *scoring_stages = Pipeline(stages=stages).fit(train_df).stages
    decoder = IndexToString(
        inputCol="prediction", outputCol="suggested", labels=indexer.labels
    )
    return PipelineModel([*scoring_stages, decoder])


def run_community_model(
    posts: DataFrame,
    communities: DataFrame,
    model_path: str,
    holdout_start: int = HOLD_OUT_FROM,
) -> DataFrame:
    """Fit naive Bayes on title tokens and predict a configured community for every post.

    The model is saved as an MLlib pipeline to ``model_path``, which must not already exist.
    """
    subreddits = communities.select(prefixed_name(col("community")).alias("subreddit"))
    matched_posts = lookup_join(posts, subreddits, ["subreddit"], "semi")
    valid_posts = merge_duplicates(matched_posts).filter(
        col("title").isNotNull() & is_dated()
    )
    held_out = (col("date_iso") >= holdout_start).alias("held_out")
    examples, metrics = materialize_with_metrics(
        with_title_words(valid_posts).select(*POST_KEY, held_out, "words"),
        n_training=count_if(~col("held_out")),
    )
    if not metrics["n_training"]:
        log.warning("there are no posts to learn communities from")
        return examples.drop("words").withColumn("suggested", lit(None).cast("string"))
    model = _fit_community_model(examples.filter(~col("held_out")))
    model.save(model_path)
    return model.transform(examples).select(*POST_KEY, "held_out", "suggested")


def predict_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's upvotes from features available at posting time."""
    return run_vote_model(
        load(spark, data_dir, "posts"), new_output_path(spark, "vote-model")
    )


def suggest_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a configured community for each post based on its title."""
    posts = load(spark, data_dir, "posts")
    communities = load(spark, data_dir, "communities")
    return run_community_model(
        posts, communities, new_output_path(spark, "community-model")
    )
