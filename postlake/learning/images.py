"""Train models on the pixel features of stored images.

The classifier and the label detector are saved with the ``image_models`` table schema, so the
predict, enrich and labelling jobs can load them directly.
"""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
    when,
)
from pyspark.sql.types import ArrayType

from postlake.learning.logistic import fit_logistic
from postlake.learning.splits import is_in_holdout_split
from postlake.models.linear import MAX_LABELS, LinearModel
from postlake.models.pixels import N_FEATURES
from postlake.operators.images import (
    archived_images,
    join_and_describe_files,
    readable_features,
)
from postlake.operators.joins import Lookup, broadcast_left_join
from postlake.operators.labels import normalise_labels
from postlake.operators.manifests import get_consensus_labels
from postlake.schemas import DOUBLE, INT, LONG, MODEL_ROW, record
from postlake.sinks.versioned import VersionedTable
from postlake.sources.datasets import load
from postlake.workspace import materialize, materialize_with_metrics, new_output_path

N_TARGET_LABELS = 20
N_CLUSTERS = 8
MAX_CLUSTERING_ATTEMPTS = 10

CLUSTER = record(cluster_no=INT, n_images=LONG, mean=ArrayType(DOUBLE))


def saved_models(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table where a training job saves its model."""
    return VersionedTable(spark, path, MODEL_ROW)


def _save_and_load(
    spark: SparkSession, model: LinearModel, path: str, name: str
) -> LinearModel:
    table = saved_models(spark, path)
    table.replace(model.to_table(spark, name))
    return LinearModel.from_table(table.read(), name) if model.descriptions else model


def run_classifier_training(
    manifest_df: DataFrame,
    files_df: DataFrame,
    model_path: str,
    model_name: str = "custom",
) -> DataFrame:
    """Train a classifier on the readable images that have a consensus label in the manifests.

    Returns every example with its holdout flag and the saved model's prediction.
    """
    consensus_df = get_consensus_labels(manifest_df)
    labelled_df = join_and_describe_files(
        files_df, consensus_df, "file_path", readable_features, cheap=True
    )
    is_holdout = col("held_out")
    examples_df, metrics = materialize_with_metrics(
        labelled_df.withColumn("held_out", is_in_holdout_split(col("file_path"))),
        n_training=count_if(~is_holdout),
    )
    train_df = examples_df.filter(~is_holdout).withColumn("labels", array("label"))
    labels = sorted(
        row.label for row in train_df.select("label").distinct().take(MAX_LABELS + 1)
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"the manifests hold more than {MAX_LABELS} different labels")

    fitted_model = fit_logistic(train_df, labels, metrics["n_training"])
    model = _save_and_load(
        manifest_df.sparkSession, fitted_model, model_path, model_name
    )
    label_names = lit(model.descriptions).cast("array<string>").alias("name")
    prediction = array_max(
        arrays_zip(model.scores(col("features")).alias("score"), label_names)
    )
    return examples_df.select(
        "file_path",
        "label",
        is_holdout,
        prediction["name"].alias("predicted"),
        prediction["score"].alias("confidence"),
    )


def run_detector_training(
    files_df: DataFrame,
    labels_df: DataFrame,
    model_path: str,
    model_name: str = "local",
    n_targets: int = N_TARGET_LABELS,
) -> DataFrame:
    """Train a local multi-label classifier on an external service's most frequent labels.

    Returns one row per readable archived image and target label, with the image's ``split``, the
    ground truth (``known``) and the saved model's predicted ``probability``.
    """
    feature_lookup = Lookup(readable_features(archived_images(files_df)), ["id"])
    ground_truth_df = normalise_labels(labels_df).select("id", "label")
    is_test = is_in_holdout_split(col("id"))
    counts_df = (
        feature_lookup.join(ground_truth_df.filter(~is_test), "semi")
        .distinct()
        .groupBy("label")
        .count()
    )
    targets = [
        row.label for row in counts_df.orderBy(desc("count"), "label").take(n_targets)
    ]

    target_label = when(col("label").isin(targets), col("label"))
    label_sets_df = ground_truth_df.groupBy("id").agg(
        collect_set(target_label).alias("labels")
    )
    split = when(col("labels").isNull(), "new").when(is_test, "test").otherwise("train")
    is_training = col("split") == "train"
    images_df, metrics = materialize_with_metrics(
        feature_lookup.rows.join(label_sets_df, "id", "left").withColumn(
            "split", split
        ),
        n_training=count_if(is_training),
    )

    fitted_model = fit_logistic(
        images_df.filter(is_training), targets, metrics["n_training"]
    )
    model = _save_and_load(files_df.sparkSession, fitted_model, model_path, model_name)
    label_names = lit(model.descriptions).cast("array<string>").alias("label")
    predictions = arrays_zip(
        label_names, model.scores(col("features")).alias("probability")
    )
    return images_df.select("id", "split", "labels", inline(predictions)).select(
        "id",
        "label",
        "split",
        array_contains("labels", col("label")).alias("known"),
        "probability",
    )


def _assign_clusters(images_df: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster_no`` using k-means on the distinct feature vectors, weighted by frequency."""
    distinct_df, metrics = materialize_with_metrics(
        images_df.groupBy("features").count()
    )
    if metrics["n_rows"] <= n_clusters:
        cluster_no = (row_number().over(Window.orderBy("features")) - 1).alias(
            "cluster_no"
        )
        return broadcast_left_join(
            images_df, distinct_df.select("features", cluster_no), ["features"]
        )

    vector = array_to_vector("features")
    for attempt in range(MAX_CLUSTERING_ATTEMPTS):
        # Each initialization step finds at least one centroid, so there are enough despite outliers.
        kmeans = KMeans(
            k=n_clusters, initSteps=n_clusters - 1, seed=attempt, maxIter=50, tol=1e-3
        )
        kmeans.setParams(
            featuresCol="vector", weightCol="count", predictionCol="cluster_no"
        )
        model = kmeans.fit(distinct_df.withColumn("vector", vector))
        if all(model.summary.clusterSizes):
            return model.transform(images_df.withColumn("vector", vector)).drop(
                "vector"
            )
    raise RuntimeError(f"k-means left a cluster empty {MAX_CLUSTERING_ATTEMPTS} times")


def run_clustering(
    files_df: DataFrame, centroids_path: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster readable images by colour and save the centroids.

    Returns each image's cluster and its Euclidean distance to that cluster's centroid.
    """
    images_df = materialize(readable_features(files_df.select("file_path", "body")))
    clustered_df = _assign_clusters(images_df, n_clusters)
    features = [col("features")[index] for index in range(N_FEATURES)]
    centroids_table = VersionedTable(files_df.sparkSession, centroids_path, CLUSTER)
    centroids_table.replace(
        clustered_df.groupBy("cluster_no").agg(
            count("*").alias("n_images"), array(*map(avg, features)).alias("mean")
        )
    )
    squared_diffs = (
        (value - col("mean")[index]) ** 2 for index, value in enumerate(features)
    )
    return broadcast_left_join(
        clustered_df, centroids_table.read(), ["cluster_no"]
    ).select(
        "file_path", "cluster_no", sqrt(reduce(add, squared_diffs)).alias("distance")
    )


def train_image_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a custom model on the hand-labelled manifests and test it on a 25% holdout set."""
    manifest_df = load(spark, data_dir, "manifest_lines")
    files_df = load(spark, data_dir, "image_files")
    return run_classifier_training(
        manifest_df, files_df, new_output_path(spark, "classifier")
    )


def learn_label_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a local model to predict the external service's 20 most frequent labels."""
    files_df = load(spark, data_dir, "image_files")
    labels_df = load(spark, data_dir, "image_labels")
    return run_detector_training(
        files_df, labels_df, new_output_path(spark, "detector")
    )


def cluster_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored images into eight clusters by colour similarity."""
    return run_clustering(
        load(spark, data_dir, "image_files"), new_output_path(spark, "clusters")
    )
