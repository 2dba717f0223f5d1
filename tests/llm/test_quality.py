"""Test the document and host quality rules and the discriminant analysis classifier."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import documents, generate_text
from transfermart.llm import quality_classifier, quality_rules


def test_each_rule_flags_only_its_target_defect(spark):
    texts_by_rule = {
        "": generate_text(1, 50),
        "few_words": generate_text(2, 49),
        "repeated_words": f"{generate_text(3, 15)} {generate_text(4, 29)} {generate_text(3, 15)}",
        "symbols": generate_text(5).replace(" ", "| "),
        "duplicate_lines": generate_text(6) + "\nmenu" * 9,
        "capitals": generate_text(7).replace("w", "WWWWWW"),
        "word_length": generate_text(8).replace("w", "w" * 30),
    }
    verdicts_df = quality_rules.judge(
        documents(spark, list(enumerate(texts_by_rule.values())))
    )
    assert [
        ",".join(row.failed_rules) for row in verdicts_df.orderBy("doc_id").collect()
    ] == list(texts_by_rule)


def test_host_filter_drops_spam_host_but_keeps_host_with_few_pages(spark):
    page_counts = {f"site{i}.example": (18, 2) for i in range(12)}
    page_counts |= {
        "https://user@WWW.spam.example:80/a?b": (1, 20),
        "spam.example": (2, 17),
    }
    page_counts |= {"small.example": (1, 2), None: (1, 30)}
    pages = [
        (host, n < good)
        for host, (good, bad) in page_counts.items()
        for n in range(good + bad)
    ]
    rows = [
        (n, generate_text(n, 60 if is_good else 5), host)
        for n, (host, is_good) in enumerate(pages)
    ]
    retained_counts = (
        quality_rules.filter_by_quality(documents(spark, rows))
        .groupBy("source")
        .count()
        .collect()
    )
    assert dict(retained_counts) == {
        host: good for host, (good, _) in page_counts.items() if "spam" not in str(host)
    }


def test_beta_prior_estimate_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5000)
    hosts = {
        "documents": doc_counts,
        "failures": rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts))),
    }
    prior = quality_rules.estimate_beta_prior(
        spark.createDataFrame(pd.DataFrame(hosts))
    )
    assert prior == pytest.approx((0.2, 20), rel=0.15)


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(2)
    labels = np.arange(90) % 3 // 2
    features = (
        rng.normal(size=(90, 3)) @ rng.normal(size=(3, 3)) * (1 + labels[:, None])
    )
    pandas_df = pd.DataFrame(features, columns=list("xyz")).assign(
        doc_id=range(90), label=labels
    )
    df = spark.createDataFrame(pandas_df)
    model = quality_classifier.fit(df.drop("label"), df, list("xyz"), 0.3, 0.2)

    priors = np.array([61, 31]) / 92
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        covariance = 0.7 * class_covs[label] + 0.3 * (
            priors[0] * class_covs[0] + priors[1] * class_covs[1]
        )
        covariance = 0.8 * covariance + 0.2 * np.diag(np.diag(covariance))
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            priors[label] * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        score for (score,) in df.orderBy("doc_id").select(model.probability()).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), rel=1e-4)


def test_single_class_model_predicts_smoothed_prior(spark):
    features_df = quality_classifier.document_statistics(
        documents(spark, [(1, generate_text(1)), (2, None)])
    )
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1)], "doc_id long, label int"
    )
    scores = features_df.select(
        quality_classifier.fit(features_df, labels).probability()
    ).collect()
    assert [score for (score,) in scores] == pytest.approx([2 / 3] * 2)
