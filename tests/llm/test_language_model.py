import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.functions.seeded import random_index
from sluicebox.llm import context_counts, context_mixing, jobs
from sluicebox.llm.unigrams import count_unigrams, unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    tokenize_lowercase,
    generate_text,
    table,
)
from tests.support import assert_same_rows

TRAINING_DOCUMENTS = [(i, generate_text(i)) for i in range(200)] + EDGE_CASE_DOCUMENTS[
    :5
]


def reference_unigram_scores(training_texts: list, docs: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    n_train, rows = counts.total(), []
    for doc_id, text, *_ in docs:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(
            math.log10((n + 1) / (n_train + len(counts) + 1)) for n in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), n_train, score)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.fit_context_mixing(documents(spark, TRAINING_DOCUMENTS))


def get_context_slots(
    fitted_model: context_mixing.ContextMixingModel,
) -> list[context_mixing.SlotTable]:
    return [
        context_mixing.SlotTable(
            *fitted_model.contexts.select("key", "slot").toArrow().columns
        )
    ]


def get_byte_windows(text: str) -> np.ndarray:
    return context_counts.extract_windows(
        *context_counts.encode_padded_texts(pa.array([text])), 0, 10**9
    )[0]


def test_unigram_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(spark):
    scores_df = unigram_scores(
        documents(spark, EDGE_CASE_DOCUMENTS),
        count_unigrams(documents(spark, TRAINING_DOCUMENTS)),
        max_shared=20,
    )
    assert_same_rows(
        scores_df.collect(),
        reference_unigram_scores(
            [row[1] for row in TRAINING_DOCUMENTS], EDGE_CASE_DOCUMENTS
        ),
    )


def test_job_holds_out_one_seventh_and_scores_high_quality_text_well(spark, dirty_dir):
    docs = table(dirty_dir, "documents")
    is_held_out = docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    scores = jobs.language_model_scores(spark, dirty_dir).toPandas()
    expected = reference_unigram_scores(
        docs.text[~is_held_out], list(docs.itertuples(index=False))
    )
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    assert_same_rows(scores[columns].itertuples(index=False), expected)
    assert (
        set(scores.doc_id[scores.held_out]) == set(docs.doc_id[is_held_out])
        and (scores.score < 0).all()
    )

    holdout = scores[scores.held_out].merge(docs).merge(table(dirty_dir, "labels"))
    high_quality_median = holdout.bits_per_byte[holdout.quality == 1].median()
    assert high_quality_median < 2.6 and holdout.score.to_numpy() == pytest.approx(
        -holdout.total_bits * math.log10(2)
    )


def test_code_lengths_match_bit_by_bit_reference(model):
    text = generate_text(900, 110)
    gates, quantized_logits = context_mixing.predict(
        get_byte_windows(text), get_context_slots(model)
    )
    inputs = quantized_logits.mT.reshape(len(gates), 2, 4, -1) / 8
    adaptive_weights = np.ones(inputs.shape[-1])
    gradient = 0
    total_bits = 0
    for i, byte in enumerate((" ".join(tokenize_lowercase(text)) + "\n").encode()):
        weighted_inputs = (
            np.rint(inputs[i] * model.mixer.weights[gates[i]] * 1024) / 1024
        )
        for bit_pos, logits in enumerate(weighted_inputs.reshape(8, -1)):
            sign = 2 * (byte >> 7 - bit_pos & 1) - 1
            mixed_logit = np.clip(round(logits @ adaptive_weights * 16) / 16, -12, 12)
            correction = np.interp(
                sign * mixed_logit,
                range(-12, 14),
                model.mixer.corrections[256 + byte >> 8 - bit_pos],
            )
            total_bits += math.log2(1 + math.exp(-mixed_logit - sign * correction))
            gradient += logits / (1 + math.exp(mixed_logit))
        if (i + 1) % context_mixing.BLOCK_BYTES == 0:
            adaptive_weights = (
                adaptive_weights + context_mixing.TEXT_LEARNING_RATE * gradient
            )
            gradient = 0
    bits, n_bytes = model.mixer.code_lengths(
        pa.array(["", generate_text(1, 900), text]), get_context_slots(model)
    )
    assert bits[2] == pytest.approx(total_bits, rel=1e-4) and n_bytes[
        [0, 2]
    ].tolist() == [1, i + 1]


def test_bit_probabilities_sum_to_one(model):
    costs, _ = model.mixer._cost_table
    assert 2.0 ** -costs[2::2] + 2.0 ** -costs[3::2, ::-1] == pytest.approx(1, abs=1e-5)


def test_training_lowers_held_out_loss_and_scrambled_text_costs_more_bits(model):
    held_out = [generate_text(seed) for seed in range(500, 520)]
    scrambled = ["".join(random.Random(0).sample(text, len(text))) for text in held_out]

    def bits_per_byte(
        mixer: context_mixing.Mixer, texts: list[str], **options
    ) -> float:
        bits, n_bytes = mixer.code_lengths(
            pa.array(texts), get_context_slots(model), **options
        )
        return bits.sum() / n_bytes.sum()

    untrained_mixer = context_mixing.Mixer(
        np.full_like(model.mixer.weights, 0.375), 0 * model.mixer.corrections
    )
    assert bits_per_byte(model.mixer, held_out) < min(
        2.2, bits_per_byte(untrained_mixer, held_out)
    )
    assert bits_per_byte(untrained_mixer, held_out) < bits_per_byte(
        untrained_mixer, held_out, text_rate=0
    )
    assert bits_per_byte(model.mixer, scrambled) > 2 * bits_per_byte(
        model.mixer, held_out
    )


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = context_mixing.fit_context_mixing(
        documents(spark, TRAINING_DOCUMENTS[::-1]).repartition(3)
    )
    assert model.contexts.exceptAll(refitted_model.contexts).isEmpty() and np.allclose(
        model.mixer.weights, refitted_model.mixer.weights
    )


def test_context_counts_and_out_of_fold_features_match_reference(spark):
    docs = documents(
        spark,
        [(i, generate_text(i % 9, 30)) for i in range(12)] + [(12, "É"), (13, "")],
    )
    counts = defaultdict(lambda: np.zeros(16))
    folds = defaultdict(set)
    window_counts = Counter()

    def get_contexts(window: bytes) -> list[tuple]:
        high, low = divmod(window[5], 16)
        return [
            ((window[5 - n : 5], prefix), nibble)
            for n in range(1, 6)
            for prefix, nibble in ((None, high), (high, low))
        ]

    def compute_features(nibble_counts: np.ndarray, nibble: int) -> list[int]:
        bit_counts = (
            nibble_counts.reshape(2**bit, 2, -1)[nibble >> 4 - bit].sum(axis=1) + 0.4
            for bit in range(4)
        )
        return [
            int(4 * math.log2(1 + nibble_counts.sum()) + 1e-9),
            *(round(8 * math.log(n_ones / n_zeros)) for n_zeros, n_ones in bit_counts),
        ]

    for text, fold in docs.select("text", random_index(3, 64, "text")).collect():
        data = ("\n" * 5 + " ".join(tokenize_lowercase(text)) + "\n").encode()
        for window in (data[i : i + 6] for i in range(len(data) - 5)):
            window_counts[window] += 1
            for context, nibble in get_contexts(window):
                counts[context][nibble] += 1
                folds[context, nibble].add(fold)

    contexts, examples = context_counts.count_contexts(docs, seed=3)
    assert sorted(row.n for row in contexts.collect()) == sorted(
        nibble_counts.sum() for nibble_counts in counts.values()
    )
    examples_by_window = {
        row.window.to_bytes(6, "little"): row for row in examples.collect()
    }
    assert {
        window: row.n for window, row in examples_by_window.items()
    } == window_counts
    for window, row in examples_by_window.items():
        for (context, nibble), features in zip(
            get_contexts(window), np.frombuffer(row.evidence, np.int8).reshape(10, 5)
        ):
            out_of_fold_counts = counts[context] * (
                1 - (np.arange(16) == nibble) / len(folds[context, nibble])
            )
            assert features.tolist() == compute_features(out_of_fold_counts, nibble)


def test_scores_are_unchanged_when_slots_exceed_broadcast_limit(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS[:5],
            *EDGE_CASE_DOCUMENTS[6:],
            (1, generate_text(1)),
            (2, generate_text(700, 2000)),
        ],
    )
    assert_same_rows(
        model.score(docs, max_shared=500).collect(), model.score(docs).collect(), 1e-5
    )


def test_chunking_long_text_preserves_code_lengths_and_bounds_memory(
    model, monkeypatch
):
    texts = pa.array(["short", generate_text(5, 2000) * 150, "", "x" * 8191])
    tables = get_context_slots(model)
    monkeypatch.setattr(context_mixing, "STRETCH_BYTES", 2**30)
    unchunked_bits, n_bytes = model.mixer.code_lengths(texts, tables)
    monkeypatch.setattr(context_mixing, "STRETCH_BYTES", 2**13)
    tracemalloc.start()
    chunked_bits, _ = model.mixer.code_lengths(texts, tables)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert chunked_bits == pytest.approx(unchunked_bits) and peak < 3 * n_bytes.sum()


def test_mixer_trains_on_every_text_using_out_of_fold_counts(spark):
    texts = [letter * 30 for letter in "bdfhjlnprtvx"]
    fitted_model = context_mixing.fit_context_mixing(
        documents(spark, list(enumerate(2 * texts)))
    )
    assert all(
        fitted_model.mixer.corrections[256 + ord(text[0]) >> 1].any() for text in texts
    )
    # Contexts that predict a letter's last bit occur only in one text and its duplicate, so those weights never update.
    weights = fitted_model.mixer.weights
    low_nibble_weights = weights.reshape(
        -1, 2, context_mixing.N_FREQUENCY_CLASSES, 4, len(context_mixing.ORDERS)
    )[:, 1]
    assert np.ptp(low_nibble_weights[:, :, 3]) == 0 < np.ptp(weights)


def test_prediction_uses_five_bytes_of_context(spark):
    fitted_model = context_mixing.fit_context_mixing(
        documents(spark, list(enumerate(20 * ["axxxxb", "cxxxxd"])))
    )
    bits, _ = fitted_model.mixer.code_lengths(
        pa.array(["axxxxb", "axxxxd"]), get_context_slots(fitted_model)
    )
    assert bits[0] + 1 < bits[1]


def test_context_keys_are_unique_and_unseen_contexts_have_zero_logits(spark):
    texts = [generate_text(seed) for seed in range(30)]
    fitted_model = context_mixing.fit_context_mixing(
        documents(spark, list(enumerate(texts)))
    )
    digit_windows = get_byte_windows(
        "".join(random.Random(0).choices("0123456789", k=5000))
    )
    assert not context_mixing.predict(
        digit_windows[1:], get_context_slots(fitted_model)
    )[1].any()

    seen = set()
    max_order = max(context_mixing.ORDERS)
    for text in texts:
        data = ("\n" * max_order + " ".join(tokenize_lowercase(text)) + "\n").encode()
        for i in range(max_order, len(data)):
            seen |= {
                (data[i - n : i], high_nibble)
                for n in context_mixing.ORDERS
                for high_nibble in (None, data[i] >> 4)
            }
    assert (
        fitted_model.contexts.select("key").distinct().count()
        == fitted_model.contexts.count()
        == len(seen)
    )


def test_edge_case_documents_get_finite_scores(spark, model):
    assert count_rows(
        model.score(documents(spark, EDGE_CASE_DOCUMENTS)), "doc_id"
    ) == Counter(row[:1] for row in EDGE_CASE_DOCUMENTS)
    rows = sorted(
        model.score(
            documents(spark, [(i, row[1]) for i, row in enumerate(EDGE_CASE_DOCUMENTS)])
        ).collect()
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    assert (
        rows[0].score == rows[1].score == rows[2].score
        and rows[7].score == rows[8].score == rows[11].score
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, EDGE_CASE_DOCUMENTS[:5])
    empty_model = context_mixing.fit_context_mixing(empty_df)
    assert [
        row.bits_per_byte for row in empty_model.score(docs).collect()
    ] == pytest.approx([8] * 5)
    assert {
        row[2:] for row in unigram_scores(docs, count_unigrams(empty_df)).collect()
    } == {(0, 0, 0.0)}
    assert (
        empty_model.score(empty_df).isEmpty()
        and unigram_scores(empty_df, count_unigrams(empty_df)).isEmpty()
    )
