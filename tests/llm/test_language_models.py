"""Tests that the context-mixing model is a valid probability distribution and learns from data."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    read_texts,
    split_words,
)
from transfermart.llm import context_mixing, lm_scoring, ragged, unigram
from transfermart.llm.context_mixing import (
    Mixer,
    ByteStream,
    code_lengths,
    counts_to_logits,
    count_table_cells,
)
from transfermart.llm.corpus import read_documents
from transfermart.llm.unigram import UnigramModel


@pytest.fixture(scope="module")
def model(spark, corpora) -> lm_scoring.LanguageModel:
    docs = read_documents(spark, corpora["sf0.01"]).filter("doc_id >= 50")
    return lm_scoring.train(docs.repartition(3), most_slot_bits=16)


@pytest.fixture(scope="module")
def unseen(corpora) -> list[str]:
    return [text for doc_id, text in read_texts(corpora["sf0.01"]) if doc_id < 50]


def compute_bits_per_text(
    texts: list[str] | pa.Array, model, mixer: Mixer | None = None
) -> np.ndarray:
    stream = ByteStream(
        pa.array(texts) if isinstance(texts, list) else texts, model.slot_bits
    )
    bits, _ = code_lengths(stream, model.table, mixer or model.mixer)
    return ragged.segment_sums(bits, stream.offsets, np.float64)


def test_context_tables_include_counts_from_all_training_texts(model, corpora):
    texts = [text for doc_id, text in read_texts(corpora["sf0.01"]) if doc_id >= 50]
    counts = np.zeros(count_table_cells(model.slot_bits), np.uint32)
    ByteStream(pa.array(texts), model.slot_bits).count_into(counts)
    assert np.array_equal(counts_to_logits(counts), model.table)


def test_next_byte_probabilities_sum_to_one(model):
    stream = ByteStream(pa.array(["of thx"]), model.slot_bits)
    total = 0.0
    for byte in range(256):
        stream.data[5] = byte
        cells, gates = stream.cells(5, 6)
        inputs = (
            np.ascontiguousarray(model.table.take(cells).T)
            .view(np.int8)
            .astype(np.float32)
        )
        total += 2 ** -model.mixer.read(inputs, gates, learn=False)[0].item()
    assert total == pytest.approx(1, abs=1e-4)


def test_block_mixing_and_update_match_scalar_reference():
    # The synthetic table and mixer cover every correction bin, as well as out-of-range logits.
    rng = np.random.default_rng(1)
    stream = ByteStream(pa.array([generate_text(1, 40), "", "a b"]), 12)
    table = rng.integers(-127, 128, 4 * count_table_cells(12), np.int8).view(np.uint32)
    mixer = Mixer.of(rng.random(len(Mixer().numbers)))
    cells, gates = stream.cells(0, len(stream.data))
    inputs = table.take(cells).view(np.int8).astype(np.float32)
    bits, updated_mixer = mixer.read(inputs, gates, learn=True)

    expected_bits = np.zeros(len(gates))
    weight_grads = np.zeros((8, 4, 8))
    bin_grads = np.zeros(49)
    for position, bit in np.ndindex(len(gates), 8):
        logits = inputs.reshape(4, -1, 8)[:, position, bit] / 12
        gate = gates[position]
        mixed_logit = min(max(float(mixer.weights[gate, :, bit] @ logits), -12), 12)
        prob = 1 / (
            1 + math.exp(-mixed_logit - mixer.corrections[round(2 * mixed_logit) + 24])
        )
        expected_bits[position] -= math.log2(prob)
        weight_grads[gate, :, bit] += (1 - prob) * logits
        bin_grads[round(2 * mixed_logit) + 24] += 1 - prob
    step = np.append(0.001 * weight_grads, 0.002 * (bin_grads - bin_grads[::-1])).clip(
        -0.1, 0.1
    )
    assert bin_grads.all()
    assert bits == pytest.approx(expected_bits, rel=1e-5)
    assert updated_mixer.numbers == pytest.approx(mixer.numbers + step, abs=1e-6)


@pytest.mark.parametrize("go_through", [code_lengths, context_mixing.learn_from])
def test_mixing_reuses_one_buffer_across_blocks(go_through, model, monkeypatch):
    # Keep a reference to each array so that a new allocation cannot reuse its address.
    buffers, original_exp = [], np.exp
    monkeypatch.setattr(
        np, "exp", lambda x, **kwargs: buffers.append(x) or original_exp(x, **kwargs)
    )
    stream = ByteStream(
        pa.array(["a" * (5 * context_mixing.BLOCK_BYTES - 1)] * 2), model.slot_bits
    )
    go_through(stream, model.table, model.mixer)
    assert len(buffers) == 10
    assert len({array.ctypes.data for array in buffers}) == 1


def test_only_mixer_state_carries_over_between_blocks(model):
    stream = ByteStream(
        pa.array([generate_text(1, 700), "", generate_text(2, 20_000), "a b"]),
        model.slot_bits,
    )
    initial_params = model.mixer.numbers.copy()
    bits, updated_mixer, param_sums = context_mixing.learn_from(
        stream, model.table, model.mixer
    )
    assert np.array_equal(model.mixer.numbers, initial_params)

    mixer = model.mixer
    expected_sums = np.zeros(len(initial_params))
    for text_start, text_end in pairwise(stream.offsets):
        for start, end in pairwise(
            [*range(text_start, text_end, context_mixing.BLOCK_BYTES), text_end]
        ):
            cells, gates = stream.cells(start, end)
            inputs = model.table.take(cells).view(np.int8).astype(np.float32)
            block_bits, mixer = mixer.read(inputs, gates, learn=True)
            assert np.array_equal(bits[start:end], block_bits)
            expected_sums += len(block_bits) * mixer.numbers
    assert np.array_equal(updated_mixer.numbers, mixer.numbers) and np.array_equal(
        param_sums, expected_sums
    )


@pytest.mark.parametrize("slot_bits", [1, 20])
def test_frequent_word_index_is_built_once_and_handles_collisions(
    slot_bits, monkeypatch
):
    batch_sizes = []
    original_slots_of = unigram._slots_of
    monkeypatch.setattr(unigram, "_SLOT_BITS", slot_bits)
    monkeypatch.setattr(
        unigram,
        "_slots_of",
        lambda x: batch_sizes.append(len(x)) or original_slots_of(x),
    )
    # These synthetic words differ only in a byte that the hash ignores.
    colliding_words = [b"12345678%c12345678" % byte for byte in b"xyz"]
    counts = {
        b"a": 5,
        b"a\0": 0,
        b"\xff": 2,
        colliding_words[0]: 3,
        colliding_words[1]: 4,
    }
    summary = unigram.UnigramSummary(
        1, 14, 4, pa.table({"word": [*counts], "count": [*counts.values()]})
    )
    for words in ([*counts, *colliding_words, b"a\0\0", b"b"], [b"a"], []):
        actual = summary._counts_of(pa.array(words, pa.binary()))
        assert actual.to_pylist() == [counts.get(word) for word in words]
    assert batch_sizes == [5, 10, 1, 0]


def test_frequent_word_lookup_compares_length_and_every_byte():
    # These synthetic words differ minimally, in length or by a single byte.
    base_words = [byte * size for byte in (b"a", b"\0") for size in range(1, 21)]
    words = base_words + [
        word[:i] + b"b" + word[i + 1 :] for word in base_words for i in range(len(word))
    ]
    for frequent in (base_words[::2], base_words[1::2], words[::3]):
        table = pa.table({"word": frequent, "count": range(len(frequent))})
        actual = unigram.UnigramSummary(1, 1, 1, table)._counts_of(pa.array(words))
        assert actual.to_pylist() == [
            frequent.index(x) if x in frequent else None for x in words
        ]


def test_training_computes_corpus_size_without_extra_scan(spark):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda text: read_count.add(1) or text, "string"
    ).asNondeterministic()
    rows = [(n, generate_text(n, 20) + " é") for n in range(10)]
    trained_model = lm_scoring.train(
        documents(spark, rows).withColumn("text", counting_udf("text")), 12
    )
    # One scan each to count words, texts and contexts, and one to train the mixer.
    assert read_count.value == 4 * len(rows)
    assert trained_model.unigrams.text_bytes == sum(
        len(text.encode()) for _, text in rows
    )


def test_small_partitions_are_coalesced_to_share_count_tables(spark, monkeypatch):
    partition_counts = []
    original_tables = lm_scoring._tables
    parallelism = spark.sparkContext.defaultParallelism

    def spy_tables(texts, slot_bits):
        partition_counts.append(texts.rdd.getNumPartitions())
        return original_tables(texts, slot_bits)

    monkeypatch.setattr(lm_scoring, "_tables", spy_tables)
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(40)])
    lm_scoring.train(docs.repartition(2 * parallelism), 12)
    assert partition_counts == [parallelism]


def test_held_out_text_has_much_lower_loss_than_reversed_text(model, unseen):
    forward_bits, reversed_bits = (
        compute_bits_per_text([x[::step] for x in unseen], model).sum()
        for step in (1, -1)
    )
    assert (
        forward_bits
        < 3 * sum(len(text.encode()) for text in unseen)
        < reversed_bits / 2
    )


def test_warm_start_and_online_learning_both_reduce_loss(model, unseen, monkeypatch):
    cold_start_bits = compute_bits_per_text(unseen, model, Mixer()).sum()
    assert compute_bits_per_text(unseen, model).sum() < cold_start_bits
    monkeypatch.setattr(context_mixing, "_LARGEST_STEP", 0)
    assert cold_start_bits < compute_bits_per_text(unseen, model, Mixer()).sum()


def test_mixer_and_unigram_weight_are_trained_on_long_texts(spark):
    rows = [(n, generate_text(n, 4000)) for n in range(12)]
    assert min(len(text) for _, text in rows) > 8192
    trained_model = lm_scoring.train(documents(spark, rows), 12)
    short_texts = [generate_text(99, 60)]
    assert compute_bits_per_text(short_texts, trained_model) < compute_bits_per_text(
        short_texts, trained_model, Mixer()
    )
    assert trained_model.unigrams.summary.weight > 1 / 1025


def test_training_uses_out_of_fold_counts_for_every_text(spark, monkeypatch):
    captured, original_gains = [], UnigramModel.gains
    monkeypatch.setattr(
        UnigramModel,
        "gains",
        lambda *args: captured.append(original_gains(*args)) or captured[0],
    )
    docs = documents(
        spark, [(n, generate_text(n % 550, 30 if n else 4000)) for n in range(600)]
    )
    trained_model = lm_scoring.train(docs.repartition(7), 12, frequent_words=50)

    keyed_df = docs.selectExpr(
        "xxhash64(bigint(doc_id), text, 0)", "xxhash64(text) & 1", "text"
    )
    rows = sorted(keyed_df.collect())
    weights = 1 / (1 + 2.0 ** np.arange(10, -6, -1))
    folds = [[text for _, fold, text in rows if fold == fold_id] for fold_id in (0, 1)]
    param_sums, total_bytes, expected_gains = 0, 0, 0
    for held_out_texts, train_texts in (folds, folds[::-1]):
        context_counts = np.zeros(count_table_cells(12), np.uint32)
        stream = ByteStream(pa.array(held_out_texts), 12)
        ByteStream(pa.array(train_texts), 12).count_into(context_counts)
        bits, _, fold_sums = context_mixing.learn_from(
            stream, counts_to_logits(context_counts), Mixer()
        )
        param_sums = param_sums + fold_sums
        total_bytes = total_bytes + len(bits)
        counts = Counter(
            word for text in train_texts for word in split_words(lowercase_ascii(text))
        )
        total_words = counts.total()
        word_bits = iter(stream.by_word(bits))
        end_prob = (len(train_texts) + 0.5) / (total_words + len(train_texts) + 1)
        for words in (split_words(lowercase_ascii(text)) for text in held_out_texts):
            for position, word in enumerate(words, 1):
                boundary_prob = end_prob if position == len(words) else 1 - end_prob
                ratio = (
                    max(counts[word] - 1, 0) * boundary_prob * 2 ** next(word_bits)
                    + len(counts)
                ) / total_words
                expected_gains += np.log1p(weights * (ratio - 1))
    assert trained_model.mixer.numbers == pytest.approx(
        param_sums / total_bytes, abs=1e-5
    )
    assert captured[0] == pytest.approx(expected_gains, rel=1e-4, abs=0.01)
    assert trained_model.unigrams.summary.weight == weights[expected_gains.argmax()]


def test_loss_is_independent_of_batching_case_and_whitespace(model, unseen):
    texts = ["", "a", generate_text(1, 9000), *unseen[:5]]
    unbatched_bits = [compute_bits_per_text([text], model)[0] for text in texts]
    assert compute_bits_per_text(texts, model) == pytest.approx(
        unbatched_bits, rel=1e-6
    )
    assert compute_bits_per_text([" Of\n\tTHE "], model) == compute_bits_per_text(
        ["of the"], model
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = documents(spark, [(1, "abc"), (2, None)])
    scores_df = lm_scoring.score(docs, lm_scoring.train(docs.limit(0)))
    assert_same_rows(
        scores_df.select("n_bytes", "bits_per_byte").collect(), [(4, 8.0), (1, 8.0)]
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    docs = documents(spark, make_edge_case_rows())
    models = (
        lm_scoring.train(docs.filter("doc_id > 20"), 12, frequent_words=n)
        for n in (0, 500)
    )
    assert_same_rows(*(lm_scoring.score(docs, model).collect() for model in models))


def test_word_scores_interpolate_mixer_and_discounted_unigrams(
    spark, model, unseen, corpora
):
    train_docs = [
        split_words(lowercase_ascii(x))
        for doc_id, x in read_texts(corpora["sf0.01"])
        if doc_id >= 50
    ]
    counts = Counter(word for words in train_docs for word in words)
    total_words = counts.total()
    end_prob = (len(train_docs) + 0.5) / (counts.total() + len(train_docs) + 1)

    def compute_expected_bits(text: str) -> float:
        stream = ByteStream(pa.array([text]), model.slot_bits)
        words = split_words(lowercase_ascii(text))
        remaining_bits = code_lengths(stream, model.table, model.mixer)[0].astype(float)
        bits = 0.0
        for position, word in enumerate(words, 1):
            word_bits, remaining_bits = np.split(
                remaining_bits, [len(word.encode()) + 1]
            )
            mixer_prob = 2 ** -word_bits.sum()
            boundary_prob = end_prob if position == len(words) else 1 - end_prob
            unigram_prob = (
                max(counts[word] - 1, 0) * boundary_prob + len(counts) * mixer_prob
            ) / total_words
            bits -= math.log2(
                mixer_prob + model.unigrams.summary.weight * (unigram_prob - mixer_prob)
            )
        return bits + remaining_bits.sum()

    rows = list(enumerate(["", "The", " ", "never-seen-before", *unseen[:10]]))
    scores = (
        lm_scoring.score(documents(spark, rows), model)
        .select("doc_id", "bits")
        .collect()
    )
    assert dict(scores) == pytest.approx(
        {n: compute_expected_bits(text) for n, text in rows}, rel=1e-6
    )


def test_unigrams_dominate_when_context_tables_have_many_collisions(spark, model):
    docs = documents(spark, [(n, generate_text(n, 500, 20_000)) for n in range(400)])
    hash_words_expr = "array_join(transform(split(text, ' '), word -> left(md5(word), 12)), ' ') AS text"
    docs = docs.selectExpr("doc_id", hash_words_expr)
    undersized_model = lm_scoring.train(docs.filter("doc_id >= 10"), most_slot_bits=12)
    assert (
        model.unigrams.summary.weight < 0.5 < undersized_model.unigrams.summary.weight
    )
    scores = lm_scoring.score(docs.filter("doc_id < 10"), undersized_model).collect()
    assert len(scores) == 10 and all(row.bits < row.mixer_bits / 2 for row in scores)


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_training_and_scoring_handle_invalid_utf8(spark):
    # These synthetic texts are intentionally invalid UTF-8.
    docs = documents(spark, [(n, generate_text(n)) for n in range(60)])
    docs = docs.selectExpr("doc_id", "concat(text, string(X'20FFC32041E282')) AS text")
    scores = lm_scoring.score(docs, lm_scoring.train(docs)).collect()
    assert len(scores) == 60 and all(0 < row.bits_per_byte < 8 for row in scores)
