"""Dense features for toxicity detection, based on a lexicon learned from labeled texts in any language."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.tasks import (
    Arrays,
    WorkerCachedBroadcast,
    map_texts,
    iter_text_chunks,
    select_sanitized_text,
)
from sluicebox.llm.words import Words, segment_sums, split_words
from sluicebox.operators.blocks import to_numpy

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "ihr", "euch"),
    *("tu", "toi", "ton", "ta", "tes", "vous", "votre"),
    *("tú", "te", "ti", "tus", "usted", "ustedes", "vosotros"),
)

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

LEXICON_FEATURES = ("density", "weight", "strong_hits", "strongest")
FEATURES = (
    *(f"{unit}_{name}" for unit in ("word", "stem") for name in LEXICON_FEATURES),
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)

N_FOLDS = 5
STEM_CHARS = 5
STEM_MARKER = " "
MAX_TERM_CHARS = 40

# Prior log odds that a term is abusive, and the assumed toxic fraction of texts that contain an abusive term.
PRIOR_LOG_ODDS = math.log(1e-3)
ABUSIVE_SHARE = 0.95
MIN_LOG_ODDS = -3.0
KNOWN_LOG_ODDS = 10.0


@dataclass
class Lexicon:
    """Words and stems with their log odds of being abusive: one column per held-out fold, then one for all data."""

    terms: list[str]
    log_odds: np.ndarray


def fit_lexicon(examples: DataFrame, known_words: Sequence[str] = ()) -> Lexicon:
    """Build a lexicon from the predictive terms in ``(text, toxic, fold)`` rows, plus known abusive words.

    Each term is scored by a likelihood ratio: texts containing it are nearly all toxic, versus toxic at the base rate.
    Only terms from toxic examples can pass the threshold, so the labeled sample bounds the lexicon size.
    """
    n_toxic, n_total = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    base_rate = min((n_toxic + 1) / (n_total + 2), 0.5)
    log_ratios = np.log(
        [(1 - ABUSIVE_SHARE) / (1 - base_rate), ABUSIVE_SHARE / base_rate]
    )

    def compute_evidence(batches):
        return (
            _term_evidence(chunk, log_ratios) for chunk in iter_text_chunks(batches)
        )

    fold_cols = [f"fold{fold}" for fold in range(N_FOLDS)]
    schema = ", ".join(["term string", *(f"{fold} double" for fold in fold_cols)])
    evidence = select_sanitized_text(examples, "toxic", "fold").mapInArrow(
        compute_evidence, schema
    )
    term_sums = evidence.groupBy("term").agg(
        *(F.sum(fold).alias(fold) for fold in fold_cols)
    )
    overall = sum(map(F.col, fold_cols)) + PRIOR_LOG_ODDS
    log_odds = F.array(
        *(
            F.round(odds, 6)
            for odds in [*(overall - F.col(fold) for fold in fold_cols), overall]
        )
    )
    selected = term_sums.select("term", log_odds.alias("log_odds")).filter(
        F.array_max("log_odds") > MIN_LOG_ODDS
    )
    term_table = selected.toArrow().sort_by("term")

    known_terms = [word.lower() for word in known_words]
    learned_log_odds = to_numpy(term_table["log_odds"]).reshape(-1, N_FOLDS + 1)
    known_log_odds = np.full((len(known_terms), N_FOLDS + 1), KNOWN_LOG_ODDS)
    return Lexicon(
        known_terms + term_table["term"].to_pylist(),
        np.vstack([known_log_odds, learned_log_odds]),
    )


def with_features(
    docs: DataFrame, lexicon: Lexicon, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` plus a ``features`` array, ordered as in ``FEATURES``.

    If ``keep_cols`` includes ``fold``, each row uses the out-of-fold lexicon, which prevents label leakage.
    """
    broadcast = WorkerCachedBroadcast(
        docs.sparkSession,
        lambda: (pa.array(lexicon.terms, pa.string()), lexicon.log_odds),
    )

    def extract_features(chunk: pa.RecordBatch) -> Arrays:
        folds = (
            chunk["fold"].to_numpy()
            if "fold" in keep_cols
            else np.full(len(chunk), N_FOLDS)
        )
        return {"features": text_features(chunk["text"], folds, *broadcast())}

    return map_texts(docs, extract_features, "features array<double>", keep_cols)


def text_features(
    texts: pa.Array, folds: np.ndarray, terms: pa.Array, log_odds: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. All features are 0 for a text with no words."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    inv_n_words = 1 / np.maximum(n_words, 1)
    normalized, is_obfuscated = _normalize_words(words.distinct)

    def sum_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[positions], values, len(texts))

    is_second_person = pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)).to_numpy(
        zero_copy_only=False
    )
    pronoun_positions = np.flatnonzero(is_second_person[words.index])
    columns = []
    proximity = 0
    for forms in (normalized, _stems(normalized)):
        term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()[words.index]
        hits = np.flatnonzero(term_ids >= 0)
        odds = log_odds[term_ids[hits], folds[text_ids[hits]]]
        hits = hits[odds > MIN_LOG_ODDS]
        odds = odds[odds > MIN_LOG_ODDS]
        weights = 1 / (1 + np.exp(-odds))
        strongest = segment_sums(
            np.log1p(odds - MIN_LOG_ODDS),
            np.searchsorted(hits, words.offsets),
            np.maximum,
        )
        n_strong = sum_per_text(hits, odds > 0)
        columns += [
            n_strong * inv_n_words,
            sum_per_text(hits, weights),
            n_strong,
            strongest,
        ]
        proximity = np.maximum(
            proximity,
            sum_per_text(
                hits, weights * _pronoun_proximity(hits, pronoun_positions, text_ids)
            ),
        )

    def compute_char_rate(pattern: str) -> np.ndarray:
        matches = words.sums(
            pc.count_substring_regex(words.distinct, pattern).to_numpy()
        )
        return matches / np.maximum(pc.utf8_length(texts).to_numpy(), 1)

    columns += [words.sums(is_second_person) * inv_n_words, proximity]
    columns += [compute_char_rate(r"\p{Lu}"), compute_char_rate("[!?¡¿]")]
    return np.stack(
        [*columns, words.sums(is_obfuscated) * inv_n_words, np.log1p(n_words)], axis=1
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate words. Return them with a mask of the obfuscated ones.

    Words longer than ``MAX_TERM_CHARS`` are truncated and suffixed with a hash of the full word.
    """
    trimmed = pc.utf8_trim(pc.utf8_lower(words), string.punctuation + "¡¿«»„“”‘’…")
    repeat_pattern = "|".join(letter * 3 for letter in string.ascii_lowercase)
    is_obfuscated = pc.match_substring_regex(
        trimmed, rf"\pL[{''.join(LEETSPEAK_MAP)}*._]+\pL|{repeat_pattern}"
    )
    char_map = str.maketrans({**LEETSPEAK_MAP, **dict.fromkeys("*._")})
    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(char_map))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )
    is_long = pc.greater(pc.utf8_length(normalized), MAX_TERM_CHARS)
    truncated = [
        word[:MAX_TERM_CHARS] + xxhash.xxh64_hexdigest(word.encode())
        for word in normalized.filter(is_long).tolist()
    ]
    return pc.replace_with_mask(
        normalized, is_long, pa.array(truncated, trimmed.type)
    ), is_obfuscated.to_numpy(zero_copy_only=False)


def _stems(words: pa.Array) -> pa.Array:
    """Truncate words to a prefix shared by their inflected forms, adding a marker so stems never collide with words."""
    return pc.utf8_replace_slice(words, STEM_CHARS, 2**31, STEM_MARKER)


def _pronoun_proximity(
    positions: np.ndarray, pronoun_positions: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the inverse word distance from each position to the nearest pronoun in the same text, or 0 if none."""
    proximity = np.zeros(len(positions))
    for side in (-1, 0) if len(pronoun_positions) else ():
        nearest = pronoun_positions.take(
            np.searchsorted(pronoun_positions, positions) + side, mode="clip"
        )
        proximity = np.maximum(
            proximity,
            (text_ids[nearest] == text_ids[positions])
            / np.maximum(abs(nearest - positions), 1),
        )
    return proximity


def _term_evidence(chunk: pa.RecordBatch, log_ratios: np.ndarray) -> pa.RecordBatch:
    """For each word and stem in a chunk, sum the log-likelihood ratios of the texts containing it, per fold."""
    words: Words = split_words(chunk["text"])
    normalized, _ = _normalize_words(words.distinct)
    encoded = pa.concat_arrays([normalized, _stems(normalized)]).dictionary_encode()
    text_ids = np.repeat(np.arange(len(chunk)), np.diff(words.offsets))
    occurrences = (
        encoded.indices.to_numpy().reshape(2, -1)[:, words.index].astype(np.int64)
        * len(chunk)
        + text_ids
    )
    term_ids, term_text_ids = np.divmod(
        pc.unique(occurrences.ravel()).to_numpy(), len(chunk)
    )
    bins = term_ids * N_FOLDS + chunk["fold"].to_numpy()[term_text_ids]
    n_terms = len(encoded.dictionary)
    sums = np.bincount(
        bins, log_ratios[chunk["toxic"].to_numpy()[term_text_ids]], n_terms * N_FOLDS
    ).astype(float)
    columns = {f"fold{fold}": sums[fold::N_FOLDS] for fold in range(N_FOLDS)}
    return pa.record_batch({"term": encoded.dictionary, **columns})
