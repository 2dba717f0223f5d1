"""Test the labeling functions, label model and classifier. All abusive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, generate_text
from transfermart.llm import toxicity
from transfermart.llm.label_model import UNKNOWN, LabelModel
from transfermart.llm.toxicity_voters import TokenizedChunk, LabelingFunctions


def test_labeling_functions_match_whole_words_stems_and_patterns():
    expected_votes = {
        "": set(),
        "A foolproof trashcan.": set(),
        "IDIOTIC!": {"insults"},
        "You are such a loser, clown. Shut up": {
            "insults",
            "dense_insults",
            "attack",
            "dismissal",
        },
        f"scum scum {generate_text(1, 300)}": {"dehumanising"},
    }
    lfs = LabelingFunctions()
    chunk = TokenizedChunk(pa.array(list(expected_votes)))
    votes = lfs.votes(chunk, lfs.hits(chunk))
    assert [set(np.array(lfs.names)[row == 1]) for row in votes] == list(
        expected_votes.values()
    )


def test_unsupervised_label_model_estimates_accuracies_and_discounts_duplicate_votes():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5], [0.01, 0.02, 0.05, 0.1]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(np.int64)[
        :, [0, 1, 2, 3, 3]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(patterns), UNKNOWN), counts)
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[x == 1].mean() for x in votes.T], abs=0.05
    )
    assert model.correlations[3, 4] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 1, 1]])) < 0.1


def test_learns_toxic_term_from_cooccurrence_without_labels(spark):
    toxic_text = "you stupid idiot , worthless scum , zorblax"
    rows = [
        (n, f"{generate_text(n, 60, 300)} {toxic_text if n % 5 == 0 else ''}")
        for n in range(200)
    ]
    empty_labels = spark.createDataFrame([], "doc_id int, label int")
    model = toxicity.train(documents(spark, rows), empty_labels)
    test_rows = [
        (1, f"{generate_text(901, 30, 300)} {'zorblaxes ' * 5}"),
        (2, generate_text(902, 30, 300)),
        (3, None),
    ]
    scores = dict(toxicity.score(documents(spark, test_rows), model).collect())
    assert scores[1] > 0.5 and max(scores[2], scores[3]) < 0.1


def test_learns_out_of_lexicon_terms_from_bounded_labeled_sample(spark):
    def make_toxic_suffix(doc_id: int) -> str:
        return f"grümpf{doc_id}a grümpf{doc_id}b" if doc_id % 4 == 0 else ""

    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 60, 300)} {make_toxic_suffix(n)}")
            for n in range(300)
        ],
    )
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS label")
    scores = toxicity.score(
        docs, toxicity.train(docs, labels, training_docs=80)
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.3} == set(range(0, 300, 4))


def test_retains_rare_terms_in_large_toxic_vocabulary(spark):
    common_terms, rare_terms = (
        [f"{prefix}{n:03}grümpf" for n in range(400)] for prefix in "жю"
    )
    suffixes = [
        " ".join(words) for words in (common_terms, common_terms, rare_terms)
    ] + [""] * 9
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 60, 300)} {suffixes[n % 12]}") for n in range(240)],
    )
    labels = spark.range(240).selectExpr("id AS doc_id", "int(id % 12 < 3) AS label")
    model = toxicity.train(docs, labels)
    test_rows = [
        (1, f"{generate_text(901, 60, 300)} {suffixes[2]}"),
        (2, generate_text(902, 460, 300)),
    ]
    scores = dict(toxicity.score(documents(spark, test_rows), model).collect())
    assert scores[1] > 0.5 and scores[2] < 0.1
    assert {*common_terms, *rare_terms} <= set(model.terms) & set(
        model.voters.lexicons["mined_words"]
    )


def test_sample_size_is_bounded_with_null_or_duplicate_ids(spark, monkeypatch):
    sample_sizes = []
    select_terms = toxicity._telling_terms

    def select_terms_spy(sample):
        sample_sizes.append(sample.count())
        return select_terms(sample)

    monkeypatch.setattr(toxicity, "_telling_terms", select_terms_spy)
    docs = documents(
        spark, [((None, 1, n)[n % 3], generate_text(n % 250, 20)) for n in range(300)]
    )
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id int, label int")
    toxicity.train(docs, labels, training_docs=25)
    assert sample_sizes == [25, 25]
