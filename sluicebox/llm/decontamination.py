"""Detect verbatim and paraphrased benchmark contamination in documents using latent semantic analysis (LSA).

Documents are split into overlapping TF-IDF passages, about as long as the shortest leak, and projected into a latent
space. A passage with high cosine similarity to an item's passage or answer is a candidate. Its surrounding text is
then verified against the item word by word, ignoring case and punctuation, using the longest common subsequence (LCS)
and a search for the item's answer.

The benchmark is broadcast in blocks of bounded size, so the corpus is scanned but never shuffled.
"""

import itertools
import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.columns import sanitize_text
from sluicebox.llm.corpus import row_key, exclude_keys
from sluicebox.llm.latent_space import (
    CHUNK_BYTES,
    GRAM_COLUMNS,
    TERM_BITS,
    Passages,
    Terms,
    split_passages,
    compute_idf,
    max_projections,
    passage_gram_matrix,
    iter_passage_batches,
    passage_vectors,
    project,
    randomized_svd,
    hash_terms,
    build_term_column_map,
)
from sluicebox.llm.tasks import (
    ROW_BYTES,
    Arrays,
    WorkerCachedBroadcast,
    flat_map_texts,
    select_sanitized_text,
)
from sluicebox.llm.word_index import WordBag, OverlapIndex, PhraseIndex
from sluicebox.llm.words import lengths_to_offsets
from sluicebox.operators.joins import union_all
from sluicebox.operators.ordering import running_sums
from sluicebox.runtime import (
    DEFAULT_SEED,
    drop_materialized,
    frees_scratch,
    materialize,
)

log = logging.getLogger(__name__)

PASSAGE_WORDS = 16
ITEM_PASSAGE_WORDS = 64
CLOSING_WORDS = 6
MIN_DISTINCTIVE_ANSWER_WORDS = 4
SCORES_PER_BATCH = 2**19
TERM_SCORES = 2**22
CACHED_ITEMS = 4096

MATCH_SCHEMA = (
    "item_id long, item_words long, start_word long, cosine double, common_share double, longest_run long, "
    "has_answer boolean"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for candidate retrieval and leak verification.

    A candidate must reach ``min_cosine`` times the cosine similarity expected of a verbatim copy of the same length.
    Answers only count when complete, and use ``min_answer_cosine`` instead.

    A leak must share at least ``min_words`` words with the item, in order. It must also contain a fraction
    ``min_share`` of the item's words, or ``min_share_with_answer`` plus the answer, or ``min_run`` consecutive words.
    The concatenated question and answer are also matched, using ``min_share`` and ``min_run``. If even that text is
    too short, it must match exactly. Such a short item is ignored as a common phrase if the number of distinct texts
    containing it exceeds both ``common_texts`` and the fraction ``common_share`` of all rows.
    """

    min_cosine: float = 0.35
    min_answer_cosine: float = 0.65
    common_texts: int = 10
    common_share: float = 1e-4
    min_words: int = 8
    min_share: float = 0.65
    min_share_with_answer: float = 0.4
    min_run: int = 13


@dataclass
class LatentSpace:
    """An LSA model: the IDF and column index of each hashed term, and a float16 latent vector for each column."""

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    def widened(self) -> Self:
        """Return a copy with a float32 basis, which is much faster to compute with."""
        return replace(self, basis=self.basis.astype(np.float32))

    def embed(self, passages: Passages) -> np.ndarray:
        """Project passages into the latent space."""
        return project(
            self.columns.take(passages.terms), passages.weights(self.idf), self.basis
        )


def fit_latent_space(
    docs: DataFrame, benchmark: DataFrame, rank: int = 256, seed: int = DEFAULT_SEED
) -> LatentSpace:
    """Compute IDF over all documents and fit a truncated SVD on all benchmark and document passages.

    Corpus passages are scaled so that their total weight does not exceed the benchmark's. Components shared by many
    passages, such as a language's function words, are shrunk to the weight of a single passage. Only benchmark terms
    get latent vectors; all other terms only contribute to the norm of their passages.
    """
    idf, n_passages = compute_idf(docs, PASSAGE_WORDS)
    item_texts = materialize(
        _items(benchmark)
        .select(F.concat_ws(" ", "text", "answer").alias("text"))
        .distinct()
    )
    columns = build_term_column_map(item_texts)
    item_vectors = materialize(
        passage_vectors(item_texts, idf, columns, ITEM_PASSAGE_WORDS)
    )
    n_columns = int(columns.max()) + 1
    corpus_weight = min(item_vectors.count() / max(n_passages, 1), 1)
    if n_columns <= GRAM_COLUMNS:
        rows = item_vectors
        gram = corpus_weight * passage_gram_matrix(docs, idf, columns, PASSAGE_WORDS)
    else:
        scaled_weights = F.transform(
            "weights", lambda weight: (weight * math.sqrt(corpus_weight)).cast("float")
        )
        corpus_vectors = passage_vectors(docs, idf, columns, PASSAGE_WORDS)
        rows = item_vectors.union(corpus_vectors.withColumn("weights", scaled_weights))
        gram = None
    values, vectors = randomized_svd(rows, rank, seed, n_columns, gram=gram)
    drop_materialized(item_texts, item_vectors)
    return LatentSpace(
        idf,
        columns,
        (vectors / np.maximum(values, 1, dtype=np.float32)).astype(np.float16),
    )


@frees_scratch
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace | None = None,
    rules: MatchRules = MatchRules(),
    block_bytes: int = 2**22,
    exhaustive: bool = False,
) -> DataFrame:
    """Return one row per document row and matching item, with the match metrics and approximate starting word.

    ``benchmark`` has ``(item_id long, text)`` and an optional ``answer``; if an item has none, its last words are used.
    Null or empty documents never match, nor do null or empty items unless the answer has at least ``min_words`` words.
    Duplicate documents each produce their own rows, while items are deduplicated. A match on the question alone is
    preferred, and ties go to the earliest position. Extra columns are ignored, and the result is empty if either input
    is. Very long texts are not truncated: all word hashes are held in memory, and passages are embedded in batches.

    Latent retrieval can miss weak leaks. To audit its recall, set ``exhaustive`` to take candidates from a word index
    instead, which is equivalent to comparing every window of every document with every item.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))

    def search_block(block: pa.Table) -> DataFrame:
        def match_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, Arrays]:
            return broadcast_index(broadcast_space()).leaks(chunk["text"])

        with WorkerCachedBroadcast(
            spark, partial(ItemIndex, block, rules=rules, exhaustive=exhaustive)
        ) as broadcast_index:
            return materialize(
                flat_map_texts(
                    texts, match_chunk, MATCH_SCHEMA, ("doc_id", "digest"), CHUNK_BYTES
                )
            )

    with WorkerCachedBroadcast(
        spark, (space or fit_latent_space(docs, benchmark)).widened
    ) as broadcast_space:
        matches = union_all(
            [
                search_block(block)
                for block in _iter_benchmark_blocks(benchmark, block_bytes)
            ]
        )
    return _drop_common_phrase_matches(matches, docs, rules).drop("digest")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    key = row_key(docs)
    return exclude_keys(
        docs,
        key,
        find_leaks(docs.withColumn("doc_id", key), benchmark, rules=rules).select(
            "doc_id"
        ),
    )


class ItemVariant(NamedTuple):
    """A searchable form of a benchmark row: its word hashes and the overlap required when its answer is present."""

    row: int
    words: np.ndarray
    answer: np.ndarray
    share_with_answer: float


class ItemIndex:
    """Search index over one benchmark block, for matching against chunks of texts.

    Within this class, an item is one variant of a benchmark row: the question, or the question followed by its answer.
    """

    def __init__(
        self,
        block: pa.Table,
        space: LatentSpace,
        rules: MatchRules,
        exhaustive: bool = False,
    ):
        self._space = space
        self._rules = rules
        self._items = list(_iter_item_variants(block, rules))
        self._ids = [block["item_id"][item.row].as_py() for item in self._items]
        self._masks = lru_cache(CACHED_ITEMS)(
            lambda item: position_masks(self._items[item].words.tolist())
        )
        self._lookups = self._word_lookups() if exhaustive else None

        queries = [(item_idx, item.words) for item_idx, item in enumerate(self._items)]
        for item_idx, item in enumerate(self._items):
            if (
                item.share_with_answer < rules.min_share
                and MIN_DISTINCTIVE_ANSWER_WORDS <= len(item.answer)
            ):
                queries.append((item_idx, item.answer[:CLOSING_WORDS]))
        words = [hashes for _, hashes in queries]
        terms = Terms(
            np.concatenate([np.empty(0, np.uint64), *words]),
            lengths_to_offsets([len(hashes) for hashes in words]),
        )
        passages = split_passages(terms, ITEM_PASSAGE_WORDS)
        item_indices = np.array([item_idx for item_idx, _ in queries], int)[
            passages.owners
        ]
        order = item_indices.argsort(stable=True)
        vectors = space.embed(passages)[order]
        n_words = passages.counts.sum(axis=1)[order]
        self._owners = item_indices[order]
        self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self._directions = (vectors / self._lengths[:, None]).T.copy()
        verbatim_cosine = np.sqrt(
            np.minimum(n_words, PASSAGE_WORDS) / np.maximum(n_words, PASSAGE_WORDS)
        )
        min_ratio = np.where(
            passages.owners[order] < len(self._items),
            rules.min_cosine,
            rules.min_answer_cosine,
        )
        self._least = (min_ratio * verbatim_cosine).astype(np.float32)
        min_products = self._least * self._lengths
        can_precompute = (
            0 < len(space.basis) * len(min_products) <= TERM_SCORES
            and min_products.min() > 0
        )
        self._term_scores = (
            space.basis @ (self._directions / min_products) if can_precompute else None
        )

    def leaks(self, texts: pa.Array) -> tuple[np.ndarray, Arrays]:
        """Return the text index and the ``MATCH_SCHEMA`` columns of each verified match."""
        words = hash_terms(texts)
        candidates = defaultdict(lambda: defaultdict(list))
        for batch in (
            self._shared_words(words)
            if self._lookups
            else self._latent_candidates(words)
        ):
            for text_idx, item, start in zip(*(column.tolist() for column in batch)):
                candidates[text_idx][item].append(start)
        text_indices, columns = [], defaultdict(list)
        for text_idx in sorted(candidates):
            for match in self._matches(words.of_text(text_idx), candidates[text_idx]):
                text_indices.append(text_idx)
                for name, value in match.items():
                    columns[name].append(value)
        return np.array(text_indices, int), columns

    def _matches(
        self, text: np.ndarray, candidates: dict[int, list[int]]
    ) -> Iterable[dict]:
        """Verify one text's candidates and return the metrics of the first matching variant of each benchmark row."""
        matches, matched_rows = {}, set()
        for item, starts in sorted(candidates.items()):
            row, item_words, *_ = self._items[item]
            if row not in matched_rows and (
                metrics := self._confirm(text, item, starts)
            ):
                matched_rows.add(row)
                matches[item] = metrics | {
                    "item_id": self._ids[item],
                    "item_words": len(item_words),
                    "cosine": -1.0,
                }
        for passages in (
            iter_passage_batches(
                Terms(text, lengths_to_offsets([len(text)])), PASSAGE_WORDS
            )
            if matches
            else ()
        ):
            vectors = self._space.embed(passages)
            for item, match in matches.items():
                match["cosine"] = max(match["cosine"], self._best_cosine(vectors, item))
        return matches.values()

    def _word_lookups(self) -> list[OverlapIndex | PhraseIndex]:
        """Build the indexes for each match rule: item n-grams, answers and bag-of-words overlap.

        A short answer can occur anywhere, so its item is indexed with the lower overlap threshold instead.
        """
        rules = self._rules
        phrases = defaultdict(list)
        bags = []
        for item, (_, item_words, answer, share_with_answer) in enumerate(self._items):
            n, min_overlap = len(item_words), min(rules.min_share, share_with_answer)
            if n < rules.min_words:
                phrases[n].append((item, item_words))
                continue
            for start in range(n - rules.min_run + 1):
                phrases[rules.min_run].append(
                    (item, item_words[start : start + rules.min_run])
                )
            if (
                min_overlap < rules.min_share
                and len(answer) >= MIN_DISTINCTIVE_ANSWER_WORDS
            ):
                phrases[min(len(answer), CLOSING_WORDS)].append(
                    (item, answer[:CLOSING_WORDS])
                )
                min_overlap = rules.min_share
            rarest_first = item_words[
                np.argsort(-self._space.idf[item_words >> np.uint64(64 - TERM_BITS)])
            ]
            required_words = next(
                (k for k in range(max(rules.min_words, 1), n) if k / n >= min_overlap),
                n,
            )
            bags.append(WordBag(item, rarest_first, required_words, span=2 * n))
        return [
            OverlapIndex(bags),
            *(PhraseIndex(entries, length) for length, entries in phrases.items()),
        ]

    def _shared_words(self, words: Terms) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text, item, word position) arrays with a hit in every window that could match, or at its answer."""
        for index in self._lookups:
            positions, items = index.find(words.hashes)
            text_indices = words.offsets.searchsorted(positions, "right") - 1
            yield text_indices, items, positions - words.offsets[text_indices]

    def _latent_candidates(self, words: Terms) -> Iterator[tuple[np.ndarray, ...]]:
        for passages in iter_passage_batches(words, PASSAGE_WORDS):
            if self._term_scores is not None:
                passages = self._promising(passages)
            yield from self._close_passages(passages, self._space.embed(passages))

    def _promising(self, passages: Passages) -> Passages:
        """Keep passages whose dot product with any item passage meets its threshold, allowing for rounding error.

        The dot product is linear in the terms, so summing precomputed term scores avoids embedding the other passages.
        """
        terms = self._space.columns.take(passages.terms)
        weights = passages.weights(self._space.idf)
        rows = np.flatnonzero(
            max_projections(terms, weights, self._term_scores) >= 0.999
        )
        return Passages(*(column[rows] for column in passages))

    def _close_passages(
        self, passages: Passages, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text, item, last word position) arrays for each similar pair of document and item passages.

        A passage with a very small latent norm has no meaningful direction, so its norm is clamped to at least that of
        the item passage when computing the cosine.
        """
        norms = np.sqrt(np.einsum("pk,pk->p", vectors, vectors))
        thresholds = self._least
        eligible = np.flatnonzero(
            norms >= (thresholds * self._lengths).min(initial=np.inf)
        )
        for rows in np.array_split(
            eligible, 1 + len(eligible) * len(self._lengths) // SCORES_PER_BATCH
        ):
            products = vectors[rows] @ self._directions
            hits, cols = np.divmod(
                np.flatnonzero(products >= thresholds * self._lengths),
                len(self._lengths),
            )
            is_similar = (
                products[hits, cols]
                / np.maximum(norms[rows[hits]], self._lengths[cols])
                >= thresholds[cols]
            )
            matched = rows[hits[is_similar]]
            yield passages.owners[matched], self._owners[
                cols[is_similar]
            ], passages.starts[matched] + PASSAGE_WORDS - 1

    def _best_cosine(self, vectors: np.ndarray, item: int) -> float:
        item_slice = slice(*self._owners.searchsorted([item, item + 1]))
        norms = np.maximum(
            np.linalg.norm(vectors, axis=1)[:, None], self._lengths[item_slice]
        )
        return float((vectors @ self._directions[:, item_slice] / norms).max())

    def _confirm(
        self, text: np.ndarray, item: int, starts: Iterable[int]
    ) -> dict | None:
        """Check windows of twice the item's length around ``starts``; return the best match's metrics, or None."""
        variant, rules = self._items[item], self._rules
        n = len(variant.words)
        answer = variant.answer
        masks = self._masks(item)
        stride = max(n // 2, 1)
        lookback = 2 * n + PASSAGE_WORDS
        min_start = min(starts := sorted(starts), default=0)
        groups = (
            list(group)
            for _, group in itertools.groupby(
                starts, lambda start: (start - min_start) // lookback
            )
        )
        eligible = (
            group
            for group in groups
            if self._may_hold(
                text, item, max(group[0] - lookback, 0), group[-1] + 2 * n
            )
        )
        if not (starts := list(itertools.chain.from_iterable(eligible))):
            return None
        window_indices = {
            i
            for start in starts
            for i in range(-(-max(start - lookback, 0) // stride), start // stride + 1)
        }
        lcs = {
            i
            * stride: common_subsequence(
                masks, n, text[i * stride : i * stride + 2 * n].tolist()
            )
            for i in window_indices
        }
        for first in sorted(lcs, key=lambda first: (-lcs[first], first)):
            if lcs[first] < min(rules.min_words, n):
                break
            overlap = lcs[first] / n
            window = text[first : first + 2 * n].tolist()
            has_answer = (
                answer.tobytes()
                in text[first : first + 2 * n + len(answer) + PASSAGE_WORDS].tobytes()
            )
            is_similar = n >= rules.min_words and overlap >= (
                variant.share_with_answer if has_answer else rules.min_share
            )
            required_run = (
                0 if is_similar else min(n, max(rules.min_run, rules.min_words))
            )
            # Cheap prefilter: most false positives lack that many consecutive item words, even ignoring order.
            may_have_run = b"\1" * required_run in bytes(
                map(masks.__contains__, window)
            )
            if may_have_run and (run := longest_run(masks, window)) >= required_run:
                return {
                    "start_word": first,
                    "common_share": overlap,
                    "longest_run": run,
                    "has_answer": has_answer,
                }
        return None

    def _may_hold(self, text: np.ndarray, item: int, first: int, end: int) -> bool:
        """Check whether ``text[first:end]`` has the words, in any order, that a matching window within it needs."""
        (_, words, answer, share_with_answer), rules, masks = (
            self._items[item],
            self._rules,
            self._masks(item),
        )
        present_mask = sum(map(masks.get, masks.keys() & text[first:end].tolist()))
        overlap = present_mask.bit_count() / len(words)
        required_run = min(len(words), max(rules.min_run, rules.min_words))
        if overlap >= rules.min_share or "1" * required_run in bin(present_mask):
            return True
        end += len(answer) + PASSAGE_WORDS
        return (
            overlap >= share_with_answer
            and answer.tobytes() in text[first:end].tobytes()
        )


def position_masks(words: list[int]) -> dict[int, int]:
    """Map each distinct word to a bitmask of its positions in the sequence."""
    masks = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def common_subsequence(masks: dict[int, int], n: int, other: list[int]) -> int:
    """Return the LCS length of ``other`` and the ``n`` words encoded in ``masks`` (bit-parallel; Hyyrö 2004)."""
    unmatched = full_mask = (1 << n) - 1
    for mask in filter(None, map(masks.get, other)):
        hits = unmatched & mask
        unmatched = (unmatched + hits | unmatched - hits) & full_mask
    return n - unmatched.bit_count()


def longest_run(masks: dict[int, int], other: list[int]) -> int:
    """Return the length of the longest contiguous run of words common to both sequences."""
    run_ends, length = [masks.get(word, 0) for word in other], 0
    while any(run_ends):
        run_ends, length = [
            prev << 1 & curr for prev, curr in zip(run_ends, run_ends[1:])
        ], length + 1
    return length


def _iter_item_variants(block: pa.Table, rules: MatchRules) -> Iterator[ItemVariant]:
    """Yield each question alone, then with its answer appended.

    An appended answer already counts towards the overlap, so it does not also lower the threshold.
    """
    questions, answers = (
        hash_terms(block[name].combine_chunks()) for name in ("text", "answer")
    )
    for row in range(len(block)):
        question = questions.of_text(row)
        answer = answers.of_text(row)
        if len(question) and (len(question) >= rules.min_words or not len(answer)):
            effective_answer = answer if len(answer) else question[-CLOSING_WORDS:]
            yield ItemVariant(
                row, question, effective_answer, rules.min_share_with_answer
            )
        if len(answer) and (len(answer) >= rules.min_words or len(question)):
            yield ItemVariant(
                row, np.concatenate([question, answer]), answer, rules.min_share
            )


def _drop_common_phrase_matches(
    matches: DataFrame, docs: DataFrame, rules: MatchRules
) -> DataFrame:
    """Drop matches of short items that occur in too many distinct texts, and log a warning."""
    is_short = F.col("item_words") < rules.min_words
    if not (short_matches := matches.filter(is_short)).isEmpty():
        text_counts = short_matches.groupBy(F.col("item_id").alias("common_id")).agg(
            F.count_distinct("digest").alias("n")
        )
        common_items = materialize(
            text_counts.filter(
                F.col("n") > max(rules.common_texts, rules.common_share * docs.count())
            )
        )
        if examples := [
            tuple(row) for row in common_items.orderBy(F.desc("n")).take(20)
        ]:
            log.warning(
                "%d short items are too common to be evidence; ids and texts: %s",
                common_items.count(),
                examples,
            )
            return matches.join(
                common_items, is_short & F.expr("item_id <=> common_id"), "left_anti"
            )
    return matches


def _items(benchmark: DataFrame) -> DataFrame:
    answer = (
        sanitize_text("answer")
        if dict(benchmark.dtypes).get("answer") == "string"
        else F.lit("")
    )
    return select_sanitized_text(
        benchmark, F.col("item_id").cast("long"), answer.alias("answer")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = _items(benchmark).distinct()
    item_bytes = F.octet_length("text") + F.octet_length("answer") + ROW_BYTES
    cumulative = running_sums(
        items, ["item_id", F.xxhash64("text", "answer")], upto=item_bytes
    )
    items_with_block = materialize(
        cumulative.withColumn(
            "block", F.floor((F.col("upto") - item_bytes) / block_bytes)
        )
    )
    for block_id in range(1 + (items_with_block.agg(F.max("block")).first()[0] or 0)):
        yield items_with_block.filter(F.col("block") == block_id).toArrow()
    drop_materialized(items_with_block)
