"""Tests that batched LDA inference fits the same model as MLlib's per-document inference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector

from postlake.learning import lda, topics
from tests.builders import make_dataframe, post

N_TERMS = 20_000


def _make_documents_df(spark, lengths, n_partitions):
    rng, rows = np.random.default_rng(0), []
    for length in lengths:
        terms = np.sort(rng.choice(max(length, 200), length, replace=False))
        rows.append((SparseVector(N_TERMS, terms, rng.integers(1, 4, length)),))
    return spark.sparkContext.parallelize(rows, n_partitions).toDF(["features"])


@pytest.mark.parametrize(
    "lengths",
    [[*range(40)] * 10 + [lda.TERMS_PER_BLOCK + 1], [0, 3]],
    ids=["many", "two"],
)
def test_model_matches_mllib(spark, lengths):
    documents_df = _make_documents_df(spark, lengths, 3)
    expected = LDA(
        k=4,
        seed=0,
        maxIter=8,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
    ).fit(documents_df)
    actual = lda.fit_lda(documents_df, 4, 8)
    np.testing.assert_allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-6
    )

    def get_topic_distributions(model):
        return [
            row.topicDistribution.toArray()
            for row in model.transform(documents_df).collect()
        ]

    np.testing.assert_allclose(
        get_topic_distributions(actual), get_topic_distributions(expected), rtol=1e-6
    )


def test_chunks_are_bounded_and_preserve_sample_counts(monkeypatch):
    monkeypatch.setattr(lda, "TERMS_PER_CHUNK", 8)
    samples = ([0, 0, 1], [1, 2, 2], [4, 4, 4])
    batches = (
        pa.record_batch({"document": doc_ids, "terms": [[5, 6]] * 3})
        for doc_ids in samples
    )
    chunks = [chunk.to_pydict() for chunk in lda._coalesce_batches(batches)]
    assert [chunk["document"] for chunk in chunks] == [[0, 1, 1, 2], [4]]
    assert [chunk["n_draws"] for chunk in chunks] == [[2, 1, 1, 2], [3]]


def test_topic_job_saves_usable_model_without_mllib_iterations(
    spark, tmp_path, monkeypatch
):
    mllib_iterations, original_fit = [], LDA.fit

    def spy_fit(estimator, documents_df):
        mllib_iterations.append(estimator.getMaxIter())
        return original_fit(estimator, documents_df)

    monkeypatch.setattr(LDA, "fit", spy_fit)
    posts_df = make_dataframe(
        spark, "posts", [post(id=str(n), title=f"a{n % 7} b{n % 9}") for n in range(60)]
    )
    labels_df = make_dataframe(spark, "image_labels", [])
    result_df = topics.run_topic_model(
        posts_df, labels_df, f"{tmp_path}/model", 3
    ).filter("kind = 'post'")
    assert sum(mllib_iterations) == 0

    saved_model = PipelineModel.load(f"{tmp_path}/model")
    assert saved_model.stages[-1].getMaxIter() == topics.TRAINING_PASSES
    predictions = saved_model.transform(
        topics.post_terms(posts_df, labels_df)
    ).collect()
    distributions_by_id = {row.id: row.topic_mix for row in result_df.collect()}
    assert len(predictions) == len(distributions_by_id) == 60
    for row in predictions:
        assert list(row.topicDistribution) == pytest.approx(distributions_by_id[row.id])
