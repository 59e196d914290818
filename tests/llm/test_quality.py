"""Test the quality classifier on synthetic prose and low-quality text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from postlake.llm.quality import MIN_QUALITY_SCORE, QualityModel, with_statistics
from postlake.llm.text_statistics import TextStatistics
from tests.comparing import assert_rows
from tests.llm.builders import DOCUMENT_SCHEMA, random_junk_text, random_prose

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(7)
    prose = [random_prose(rng, rng.randint(2, 40)) for _ in range(400)]
    return [
        (n, text if n % 4 else random_junk_text(rng), int(n % 4 > 0))
        for n, text in enumerate(prose)
    ]


@pytest.fixture(scope="module")
def docs(spark, examples):
    return spark.createDataFrame([row[:2] for row in examples], DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(spark, docs, examples):
    labels = [(n, label) for n, _, label in examples[:200]]
    labels += [*labels[:50], (None, 1), (300, None), (301, 7), (9999, 0)]
    return QualityModel.fit(
        with_statistics(docs), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_held_out_accuracy(docs, examples, model):
    scores = dict(model.score(docs).select("doc_id", "score").collect())
    assert (
        np.mean(
            [
                (scores[n] >= MIN_QUALITY_SCORE) == label
                for n, _, label in examples[200:]
            ]
        )
        > 0.98
    )


def test_scores_match_reference_gaussian_posterior(examples, model):
    features = TextStatistics()(pa.array([text for _, text, _ in examples[:200]]))
    class_features = [
        features[[label == target for *_, label in examples[:200]]] for target in (0, 1)
    ]
    covariances = [np.cov(samples.T, bias=True) for samples in class_features]
    pooled_cov = np.average(
        covariances, axis=0, weights=[len(samples) + 1 for samples in class_features]
    )
    test_points = np.linspace(
        class_features[0].mean(axis=0), class_features[1].mean(axis=0), 200
    )
    densities = []
    for samples, class_cov in zip(class_features, covariances):
        covariance = 0.9 * (0.9 * class_cov + 0.1 * pooled_cov) + np.diag(
            0.1 * features.var(axis=0) + 1e-6
        )
        centered = test_points - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        weight = (len(samples) + 1) / np.sqrt(np.linalg.det(covariance))
        densities.append(weight * np.exp(-distances / 2))
    assert model.probabilities(test_points) == pytest.approx(
        densities[1] / sum(densities), abs=1e-6
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [
        None,
        "",
        " \n",
        "😀",
        random_prose(random.Random(0), 50) * 1000,
        "same",
        "same",
    ]
    df = spark.createDataFrame([(None, text) for text in texts], DOCUMENT_SCHEMA)
    scored = (
        model.score(df.selectExpr("*", "'clash' score", "1 result"))
        .drop("text")
        .collect()
    )
    scores = [row.score for row in scored]
    assert all(0 <= score <= 1 for score in scores) and {
        row.result for row in scored
    } == {1}
    assert scores[0] == pytest.approx(scores[1]) and scores[-1] == pytest.approx(
        scores[-2]
    )
    scored_from_stats = (
        model.score_statistics(with_statistics(df)).select("score").collect()
    )
    assert [row.score for row in scored_from_stats] == pytest.approx(scores)


def test_drop_rejected_filters_documents_and_preserves_columns(spark, examples, model):
    df = spark.createDataFrame(examples[200:220], f"{DOCUMENT_SCHEMA}, score long")
    assert_rows(model.drop_rejected(df), [row for row in examples[200:220] if row[2]])
    assert_rows(model.drop_rejected(df.filter("doc_id < 0")), [])


@pytest.mark.parametrize(("labels", "prior"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, docs, labels, prior):
    fitted = QualityModel.fit(
        with_statistics(docs), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert_rows(fitted.score(docs).select("score"), [(prior,)] * 400)
