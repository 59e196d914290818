"""Tests for model quality on holdout data, which must not leak into training."""

import hashlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import array_distinct, col, isnull, size, when

from postlake.learning import images, posts, sql, topics
from postlake.learning.splits import HOLD_OUT_FROM, is_in_holdout_split
from postlake.operators.images import readable_features
from postlake.operators.posts import merge_duplicates
from postlake.plans.labelling import run_predict
from postlake.sources.datasets import load
from tests.builders import make_dataframe, picture, post
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows

FIXED_COLUMNS = {
    images.train_image_classifier: sql.CLASSIFIER_EXAMPLES,
    images.learn_label_detector: sql.DETECTOR_EXAMPLES,
    images.cluster_images: sql.CLUSTERED_FILES,
    posts.predict_upvotes: sql.VOTE_EXAMPLES,
    posts.suggest_community: sql.COMMUNITY_EXAMPLES,
    topics.discover_post_topics: sql.TOPIC_SUBJECTS,
}
LEARNED_COLUMNS = {
    *("predicted", "confidence", "probability", "cluster_no", "distance", "suggested"),
    *("topic_mix", "main_topic", "topic_terms"),
}


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", FIXED_COLUMNS, ids=lambda query: query.__name__)
def test_every_example_gets_a_prediction(
    spark, like_a_cluster, request, dataset, query
):
    data_dir = request.getfixturevalue(dataset)
    result_df = query(spark, data_dir)
    # A post with no in-vocabulary terms has a uniform topic distribution, so it has no main topic.
    required_columns = LEARNED_COLUMNS.intersection(result_df.columns) - {
        "main_topic",
        "topic_terms",
    }
    valid_df = result_df.dropna(subset=list(required_columns))
    if "main_topic" in result_df.columns:
        is_uniform = size(array_distinct("topic_mix")) == 1
        valid_df = valid_df.where(isnull("main_topic") == is_uniform)
        valid_df = valid_df.where(isnull("topic_terms") == is_uniform)
    assert valid_df.count() == result_df.count()
    assert_matches_sql(result_df.drop(*LEARNED_COLUMNS), FIXED_COLUMNS[query], data_dir)


def test_saved_classifier_is_accurate_and_reproduces_predictions(
    spark, sample_dir, tmp_path
):
    manifest_df = load(spark, sample_dir, "manifest_lines")
    files_df = load(spark, sample_dir, "image_files")
    result_df = images.run_classifier_training(
        manifest_df, files_df, str(tmp_path), "mine"
    )
    holdout_pdf = result_df.where("held_out").toPandas()
    assert len(holdout_pdf) >= 50
    assert (holdout_pdf.label == holdout_pdf.predicted).mean() >= 0.65
    predictions_df = run_predict(
        spark, files_df, "mine", images.saved_models(spark, str(tmp_path)).read()
    )
    expected = collect_sorted_rows(
        result_df.select("file_path", "predicted", "confidence")
    )
    assert_rows(predictions_df.join(result_df, "file_path", "semi"), expected)


def test_detector_ranks_test_images_without_label_leakage(spark, sample_dir, tmp_path):
    result_df = images.learn_label_detector(spark, sample_dir)
    auc_scores = []
    for _, label_pdf in result_df.where("split = 'test'").toPandas().groupby("label"):
        scores = label_pdf.probability.to_numpy()
        is_positive = label_pdf.known.to_numpy(dtype=bool)
        if is_positive.any() and not is_positive.all():
            auc_scores.append(
                np.greater.outer(scores[is_positive], scores[~is_positive]).mean()
            )
    assert np.mean(auc_scores) >= 0.68

    corrupted_label = when(is_in_holdout_split(col("id")), "wrong").otherwise(
        col("description")
    )
    labels_df = load(spark, sample_dir, "image_labels").withColumn(
        "description", corrupted_label
    )
    files_df = load(spark, sample_dir, "image_files")
    retrained_df = images.run_detector_training(files_df, labels_df, str(tmp_path))
    assert_rows(
        retrained_df.drop("split", "known"),
        collect_sorted_rows(result_df.drop("split", "known")),
    )


def test_clusters_are_compact_around_centroids(spark, sample_dir):
    features_df = readable_features(load(spark, sample_dir, "image_files"))
    result_pdf = (
        images.cluster_images(spark, sample_dir)
        .join(features_df, "file_path")
        .toPandas()
    )
    points = np.stack(result_pdf.features)
    cluster_ids = result_pdf.cluster_no.to_numpy()
    assert set(cluster_ids) == set(range(8))
    centroids = np.stack(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result_pdf)), cluster_ids]
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("n_looks", [1, 3, 8, 9])
def test_cluster_count_is_min_of_distinct_images_and_k(spark, tmp_path, n_looks):
    bodies = [picture(seed) for seed in range(n_looks)] + [picture(0)] * 200
    rows = [
        {"file_path": str(index), "body": body} for index, body in enumerate(bodies)
    ]
    files_df = make_dataframe(spark, "image_files", rows)
    clusters_df = (
        images.run_clustering(files_df, str(tmp_path)).select("cluster_no").distinct()
    )
    assert clusters_df.count() == min(n_looks, 8)


def test_vote_model_beats_mean_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    result_df = posts.predict_upvotes(spark, sample_dir)
    result_pdf = result_df.toPandas()
    holdout_pdf = result_pdf[result_pdf.held_out]
    train_mean = result_pdf[~result_pdf.held_out].log_upvotes.mean()
    error = np.linalg.norm(holdout_pdf.log_upvotes - holdout_pdf.predicted)
    assert error <= 0.8 * np.linalg.norm(holdout_pdf.log_upvotes - train_mean)

    posts_df = load(spark, sample_dir, "posts")
    inflated_upvotes = posts_df.upvotes * when(
        posts_df.date_iso >= HOLD_OUT_FROM, 50
    ).otherwise(1)
    retrained_df = posts.run_vote_model(
        posts_df.withColumn("upvotes", inflated_upvotes), str(tmp_path)
    )
    assert_rows(
        retrained_df.drop("log_upvotes"),
        collect_sorted_rows(result_df.drop("log_upvotes")),
    )

    predictions_df = posts.apply_vote_model(merge_duplicates(posts_df), str(tmp_path))
    columns = ["subreddit", "id", "predicted"]
    assert_rows(
        predictions_df.join(result_df, columns[:2], "semi")[columns],
        collect_sorted_rows(result_df[columns]),
    )


def test_saved_community_model_beats_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    posts_df = load(spark, sample_dir, "posts")
    communities_df = load(spark, sample_dir, "communities")
    result_pdf = posts.run_community_model(
        posts_df, communities_df, f"{tmp_path}/model"
    ).toPandas()
    holdout_pdf = result_pdf[result_pdf.held_out]
    majority_class = result_pdf[~result_pdf.held_out].subreddit.mode()[0]
    assert (holdout_pdf.suggested == holdout_pdf.subreddit).sum() >= 1.5 * (
        holdout_pdf.subreddit == majority_class
    ).sum()

    unseen_word = hashlib.md5(b"a word that no title has").hexdigest()
    new_posts_df = posts.with_title_words(
        make_dataframe(spark, "posts", [post(title=""), post(title=unseen_word)])
    )
    suggestions_df = (
        PipelineModel.load(f"{tmp_path}/model")
        .transform(new_posts_df)
        .select("suggested")
    )
    assert_rows(suggestions_df, [(majority_class,)] * 2)


def test_topics_separate_communities_with_disjoint_vocabularies(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [
        post(
            subreddit=f"r/{name}",
            id=str(index),
            title=" ".join(
                f"{name}{word}" for word in rng.choice(30, 8, replace=False)
            ),
        )
        for name in ("cats", "коты")
        for index in range(150)
    ]
    rows.append(post(subreddit="r/cats", id="wordless", title="?"))
    empty_labels_df = make_dataframe(spark, "image_labels", [])
    result_df = topics.run_topic_model(
        make_dataframe(spark, "posts", rows), empty_labels_df, f"{tmp_path}/model", 2
    )
    for community in result_df.where("kind = 'community'").collect():
        assert sum(community.topic_mix) == pytest.approx(1)
        assert max(community.topic_mix) > 0.8
        assert {term[:4] for term in community.topic_terms.split()} == {
            community.subreddit[2:]
        }
    no_terms_df = result_df.where("id = 'wordless'").select("main_topic", "topic_terms")
    assert_rows(no_terms_df, [(None, None)])
