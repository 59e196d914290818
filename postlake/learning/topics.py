"""Topic modelling on post titles, bodies and image labels."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    struct,
    transform,
    when,
)

from postlake.functions.text import TERM_BUCKETS, hashed_term, tokenize_unicode
from postlake.learning.lda import fit_lda
from postlake.operators.labels import normalise_labels
from postlake.operators.posts import merge_duplicates
from postlake.schemas import POST_KEY, SELF
from postlake.sources.datasets import load
from postlake.workspace import materialize, materialize_with_metrics, new_output_path

N_TOPICS = 10
TERMS_PER_TOPIC = 8
# Terms that appear in more than this fraction of posts are too common to indicate a topic.
MAX_DOC_FREQUENCY = 0.2
# Each training iteration samples the posts with replacement, at a sampling rate of 1.
TRAINING_PASSES = 20

LABEL_TERM_PREFIX = "image:"


def post_terms(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each post's ``terms``: its title and body tokens plus its image labels.

    The hashed terms in ``buckets`` are the model input. Each post keeps one label per hash bucket
    to bound the size of its label array.
    """
    label = concat(lit(LABEL_TERM_PREFIX), "label")
    label_terms = (
        normalise_labels(labels)
        .groupBy(*POST_KEY, hashed_term(label))
        .agg(F.min(label).alias("term"))
        .groupBy(*POST_KEY)
        .agg(collect_list("term").alias("label_terms"))
    )
    text = concat_ws(" ", "title", when(col("type") == SELF, col("content")))
    terms = concat(tokenize_unicode(text), coalesce("label_terms", array()))
    return (
        merge_duplicates(posts)
        .join(label_terms, list(POST_KEY), "left")
        .select(*POST_KEY, terms.alias("terms"))
        .withColumn("buckets", transform("terms", hashed_term))
    )


def _build_topic_names(
    model: LDAModel, buckets: list[str], documents: DataFrame
) -> list[str]:
    """Name each topic after the hash buckets that are frequent in it and rare in other topics.

    Each bucket is represented by its most frequent term.
    """
    weights = model.topicsMatrix().toArray()
    relevance = weights * (weights / weights.sum(axis=1, keepdims=True)) ** 2
    top_buckets = np.array(buckets)[np.argsort(-relevance, axis=0)[:TERMS_PER_TOPIC].T]
    bucket = hashed_term(col("term"))
    term_by_bucket = dict(
        documents.select(explode("terms").alias("term"))
        .filter(bucket.isin(top_buckets.ravel().tolist()))
        .groupBy("term")
        .count()
        .groupBy(bucket)
        .agg(F.max(struct("count", "term"))["term"])
        .collect()
    )
    return [" ".join(map(term_by_bucket.get, topic)) for topic in top_buckets.tolist()]


def _compute_topic_distributions(
    documents: DataFrame, n_posts: int, n_topics: int, model_path: str
) -> tuple[DataFrame, list[str]]:
    """Return the ``topic_mix`` of each post and the name of each topic.

    Posts with no in-vocabulary terms get a uniform distribution.
    """
    uniform = lit([1 / n_topics] * n_topics)
    vectorizer = CountVectorizer(
        inputCol="buckets",
        outputCol="features",
        vocabSize=TERM_BUCKETS,
        maxDF=max(2.0, MAX_DOC_FREQUENCY * n_posts),
    ).fit(documents)
    vocabulary = vectorizer.vocabulary
    if not vocabulary:
        return documents.select(*POST_KEY, uniform.alias("topic_mix")), [""] * n_topics

    lda_model = fit_lda(vectorizer.transform(documents), n_topics, TRAINING_PASSES)
    model = PipelineModel([vectorizer, lda_model])
    model.save(model_path)
    dist = vector_to_array("topicDistribution").alias("topic_mix")
    post_topics = materialize(model.transform(documents).select(*POST_KEY, dist))
    dist_or_uniform = when(array_max("topic_mix") > 0, col("topic_mix")).otherwise(
        uniform
    )
    return post_topics.withColumn("topic_mix", dist_or_uniform), _build_topic_names(
        lda_model, vocabulary, documents
    )


def run_topic_model(
    posts: DataFrame, labels: DataFrame, model_path: str, n_topics: int = N_TOPICS
) -> DataFrame:
    """Fit online LDA, save it to a new path and return post and community topic distributions.

    ``kind`` is ``post`` or ``community``; a community row has the mean distribution of its posts
    and a null ``id``. ``main_topic`` is the zero-based index of the dominant topic and
    ``topic_terms`` lists its top terms; both are null when there are no in-vocabulary terms.
    """
    documents, metrics = materialize_with_metrics(post_terms(posts, labels))
    post_topics, topic_names = _compute_topic_distributions(
        documents, metrics["n_rows"], n_topics, model_path
    )
    dist = col("topic_mix")
    mean_dist = array(*(avg(dist[index]) for index in range(n_topics))).alias(
        "topic_mix"
    )
    combined = post_topics.unionByName(
        post_topics.groupBy("subreddit").agg(mean_dist), allowMissingColumns=True
    )
    argmax = (array_position(dist, array_max(dist)) - 1).cast("int")
    main_topic = when(array_max(dist) > array_min(dist), argmax)
    return combined.select(
        when(col("id").isNull(), "community").otherwise("post").alias("kind"),
        *POST_KEY,
        dist,
        main_topic.alias("main_topic"),
        get(lit(topic_names), main_topic).alias("topic_terms"),
    )


def discover_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model and return the topic distribution of every post and community."""
    posts = load(spark, data_dir, "posts")
    labels = load(spark, data_dir, "image_labels")
    return run_topic_model(posts, labels, new_output_path(spark, "topic-model"))
