"""Toxicity scoring with weak supervision (Ratner et al., 2017). Labels help but are optional.

1. Labeling functions (LFs) built from lexicons and regexes vote on every document. If labels exist,
   a word lexicon and a stem lexicon are mined from them, which extends the method to any language.
2. A `LabelModel` estimates the accuracies and correlations of the LFs from all votes.
3. A logistic regression on term densities is trained on the label model's posterior labels.
   It generalizes to words that no LF covers, because they co-occur with words that are covered.

Null or empty texts score the same as texts with no known terms, and long texts are not truncated.
Duplicate rows get equal scores. Null ids and ids with conflicting labels are scored but treated as
unlabeled. Empty input produces no rows, and extra columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from transfermart.llm import ragged
from transfermart.llm.corpus import resolve_labels, doc_id, pin, valid_text
from transfermart.llm.label_model import UNKNOWN, LabelModel
from transfermart.llm.tasks import (
    Columns,
    map_chunks,
    map_partitions,
    partial_sum_by_key,
)
from transfermart.llm.toxicity_voters import TokenizedChunk, LabelingFunctions
from transfermart.operators.joins import lookup
from transfermart.storage.scratch import Scratch

# Maximum number of distinct texts sampled for lexicon mining (labeled texts only) and for fitting
# the regression. The label model and the scores cover all documents.
TRAINING_DOCS = 30_000

# A mined term must occur mostly in toxic texts, appear in more than one, and reach this
# log-likelihood ratio. Occurrences are capped per text so that no single text dominates.
_LEAST_PRECISION = 0.55
_LEAST_EVIDENCE = 15.0
_MOST_USES = 10

# Densities are per hundred words, smoothed by adding this many words to each text's length.
_PLAIN_WORDS = 50
_REG_PARAM = 3e-4
_FITTING_TASKS = 8

# Each word expands to several terms with three sums each, so a task buffers only a few chunks.
_CHUNKS_PER_COUNT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `weights` covers the `terms` densities, then the LF hit densities."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    intercept: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    lfs: LabelingFunctions = LabelingFunctions(),
    training_docs: int = TRAINING_DOCS,
) -> ToxicityModel:
    """Train a toxicity model on `docs`. `labels` may be empty; see `resolve_labels`.

    For mining and fitting, texts are deduplicated and the labels of duplicates are averaged.
    """
    texts = docs.select(doc_id(), valid_text())
    with Scratch(docs.sparkSession) as scratch:
        labels = pin(resolve_labels(labels), scratch)
        text_hashes = pin(_distinct_texts(texts, labels), scratch)
        mined = _telling_terms(
            pin(_sample_texts(texts, text_hashes.dropna(), training_docs), scratch)
        )
        stems = [term for term in mined if term.endswith("*")]
        lexicons = {
            "mined_words": sorted(set(mined) - set(stems)),
            "mined_stems": stems,
        }
        lfs = replace(lfs, lexicons={**lfs.lexicons, **lexicons})

        votes = pin(_compute_votes(texts, lfs), scratch)
        label_model = _fit_label_model(votes, labels, len(lfs.names))
        sampled_texts = _sample_texts(texts, text_hashes, training_docs)
        sample = pin(_with_posteriors(sampled_texts, lfs, label_model), scratch)
        terms = _telling_terms(sample)
        return ToxicityModel(
            lfs, label_model, terms, *_fit_regression(sample, lfs, terms, scratch)
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1]. Texts with no known terms get the base rate."""

    def predict_proba(chunk: pa.RecordBatch) -> Columns:
        offsets, indices, values = _extract_features(
            TokenizedChunk(chunk["text"]), model.voters, model.terms
        )
        logits = (
            ragged.segment_sums(values * model.weights[indices], offsets, np.float64)
            + model.intercept
        )
        return [0.5 + 0.5 * np.tanh(logits / 2)]

    return map_chunks(
        docs.select(doc_id(), valid_text()), predict_proba, "score double", ["doc_id"]
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _distinct_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ``text_hash`` with its mean ``label``, or null if it is unlabeled."""
    hashes = texts.select("doc_id", _text_hash())
    labeled = lookup(hashes, labels, ["doc_id"], scatter_by=["text_hash"])
    return labeled.groupBy("text_hash").agg(avg("label").alias("label"))


def _sample_texts(texts: DataFrame, text_hashes: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct texts with their labels. The text itself is never broadcast."""
    sample_key = pmod("text_hash", 1 << 40)
    count = max(text_hashes.count(), 1)
    sampled = (
        text_hashes.filter(sample_key < (1 << 40) * min(2 * size / count, 1))
        .orderBy(sample_key)
        .limit(size)
    )
    matched = texts.select("text", _text_hash()).join(broadcast(sampled), "text_hash")
    return matched.select("text", "label").distinct()


def _with_posteriors(
    sample: DataFrame, lfs: LabelingFunctions, model: LabelModel
) -> DataFrame:
    """Fill each null ``label`` with the label model's posterior probability."""

    def fill_labels(chunk: pa.RecordBatch) -> Columns:
        tokenized = TokenizedChunk(chunk["text"])
        posteriors = model.posterior(lfs.votes(tokenized, lfs.hits(tokenized)))
        return [pc.coalesce(chunk["label"], posteriors)]

    return map_chunks(sample, fill_labels, "label double", carry=["text"])


def _compute_votes(texts: DataFrame, lfs: LabelingFunctions) -> DataFrame:
    def apply_lfs(chunk: pa.RecordBatch) -> Columns:
        tokenized = TokenizedChunk(chunk["text"])
        votes = lfs.votes(tokenized, lfs.hits(tokenized)).astype(np.uint8)
        return [
            ragged.as_binary(votes.ravel(), np.arange(len(votes) + 1) * votes.shape[1])
        ]

    return map_chunks(texts, apply_lfs, "votes binary", carry=["doc_id"])


def _fit_label_model(votes: DataFrame, labels: DataFrame, n_lfs: int) -> LabelModel:
    """Fit the label model, collecting only vote pattern counts (bounded by the number of LFs)."""
    labeled = lookup(votes, labels, ["doc_id"]).fillna({"label": UNKNOWN})
    patterns = sorted(labeled.groupBy("votes", "label").count().collect())
    vote_matrix = np.array([list(row.votes) for row in patterns], np.int64).reshape(
        -1, n_lfs
    )
    gold_labels, counts = (
        np.array([row[1:] for row in patterns], np.int64).reshape(-1, 2).T
    )
    return LabelModel.fit(vote_matrix, gold_labels, counts)


def _telling_terms(sample: DataFrame) -> list[str]:
    """Return all terms predictive of toxicity, given a ``label`` in [0, 1] for each text."""
    (base_rate,) = sample.agg(avg("label")).first()
    if not base_rate or base_rate == 1:
        return []
    schema = "term string, uses double, toxic_uses double, toxic_texts double"
    partial_counts = map_partitions(sample, _count_terms, schema)
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(x).alias(x) for x in partial_counts.columns[1:])
    )
    occurrences = col("uses")
    precision = col("toxic_uses") / col("uses")

    def kl_term(observed: Column, expected: float) -> Column:
        return zeroifnull(observed * log(observed / expected))

    llr = occurrences * (
        kl_term(precision, base_rate) + kl_term(1 - precision, 1 - base_rate)
    )
    is_precise = (precision >= max(_LEAST_PRECISION, base_rate)) & (
        F.round("toxic_texts") > 1
    )
    toxic_terms = totals.filter(is_precise & (llr >= _LEAST_EVIDENCE))
    return sorted(row.term for row in toxic_terms.select("term").collect())


def _count_terms(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        tokenized = TokenizedChunk(chunk["text"])
        terms = tokenized.terms()
        rows, term_ids, counts = tokenized.term_counts(terms)
        capped = np.minimum(counts, _MOST_USES)
        labels = chunk["label"].to_numpy()[rows]
        return [
            terms,
            *(
                np.bincount(term_ids, x).astype(float)
                for x in (capped, capped * labels, labels)
            ),
        ]

    return partial_sum_by_key(map(count_chunk, chunks), _CHUNKS_PER_COUNT)


def _extract_features(
    tokenized: TokenizedChunk, lfs: LabelingFunctions, terms: list[str]
) -> tuple[np.ndarray, ...]:
    """Return the density features in CSR format: row offsets, column indices and values."""
    hits = lfs.hits(tokenized)
    rows, lf_ids = np.nonzero(hits)
    lf_entries = rows, len(terms) + lf_ids, hits[rows, lf_ids]
    term_entries = tokenized.term_counts(pa.array(terms, pa.string()))
    rows, indices, counts = map(np.concatenate, zip(term_entries, lf_entries))
    order = np.argsort(rows, kind="stable")
    densities = 100 * counts / (tokenized.word_counts[rows] + _PLAIN_WORDS)
    offsets = ragged.lengths_to_offsets(np.bincount(rows, minlength=len(hits)))
    return offsets, indices[order], densities[order]


def _fit_regression(
    sample: DataFrame, lfs: LabelingFunctions, terms: list[str], scratch: Scratch
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. Each soft label expands to one weighted row per class."""
    n_features = len(terms) + len(lfs.lexicons) + len(lfs.patterns)
    if sample.isEmpty():
        return np.zeros(n_features), 0.0

    def vectorize(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            offsets, *entries = _extract_features(
                TokenizedChunk(chunk["text"]), lfs, terms
            )
            type_and_size = [
                np.zeros(len(chunk), np.int8),
                np.full(len(chunk), n_features),
            ]
            fields = [
                *type_and_size,
                *(ragged.as_lists(part, offsets) for part in entries),
            ]
            yield [
                pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names),
                chunk["label"],
            ]

    features_df = map_partitions(
        sample, vectorize, StructType().add("features", VectorUDT()).add("p", "double")
    )
    p_toxic = least(greatest("p", lit(1e-6)), lit(1 - 1e-6))
    weighted_labels = posexplode(array(1 - p_toxic, p_toxic)).alias("label", "weight")
    train_df = (
        pin(features_df, scratch)
        .select("features", weighted_labels)
        .coalesce(_FITTING_TASKS)
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=40,
        family="binomial",
    )
    model = regression.fit(train_df)
    return model.coefficients.toArray(), model.intercept
