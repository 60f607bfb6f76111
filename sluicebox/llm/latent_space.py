"""Latent semantic analysis of passages: hashed TF-IDF vectors and their randomised singular value decomposition."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.llm.tasks import (
    Arrays,
    WorkerCachedBroadcast,
    flat_map_texts,
    sum_arrays,
    iter_text_chunks,
    select_sanitized_text,
)
from sluicebox.llm.words import (
    SPACE,
    casefolded_bytes,
    lengths_to_offsets,
    segment_ids_and_positions,
    span_hashes,
    chunk_texts,
)
from sluicebox.operators.blocks import to_numpy

TERM_BITS = 18
N_TERMS = 2**TERM_BITS
MAX_COLUMNS = 2**15
GRAM_COLUMNS = 2**12
OVERSAMPLING = 8
CHUNK_BYTES = 2**19
PASSAGES_AT_ONCE = 2**13
TILE_SIZE = 32
CACHED_VALUES = 2**17


class Terms(NamedTuple):
    """Case-insensitive 64-bit hashes of the alphanumeric tokens in a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of_text(self, text: int) -> np.ndarray:
        """Return the term hashes of the text at the given index."""
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]


class Passages(NamedTuple):
    """A batch of passages: the source text index, starting word offset, sorted term ids and term counts of each.

    A term's count is stored at its first occurrence in ``terms``; later occurrences have a count of 0.
    """

    owners: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return L2-normalised TF-IDF weights with sublinear (logarithmic) term frequency."""
        sublinear_tf = np.append(
            0, 1 + np.log(np.arange(1, self.terms.shape[1] + 1))
        ).astype(np.float32)
        weights = sublinear_tf.take(self.counts) * idf.take(self.terms)
        return weights / np.sqrt(np.einsum("pt,pt->p", weights, weights))[:, None]


def hash_terms(texts: pa.Array) -> Terms:
    """Tokenize the texts and hash each word."""
    hashes = [np.empty(0, np.uint64)]
    lengths = np.zeros(len(texts), np.int64)
    for chunk in chunk_texts(texts):
        data, offsets = casefolded_bytes(chunk.texts, keep_digits=True)
        boundaries = np.flatnonzero(np.diff(data != SPACE)) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        hashes.append(span_hashes(data, starts, ends))
        lengths[chunk.rows] += np.diff(np.searchsorted(starts, offsets))
    return Terms(np.concatenate(hashes), lengths_to_offsets(lengths))


def split_passages(words: Terms, width: int) -> Passages:
    """Split each text into passages of ``width`` words with 50% overlap. A shorter text becomes a single passage."""
    return _build_passages(words, width, *_passage_positions(words, width))


def iter_passage_batches(words: Terms, width: int) -> Iterator[Passages]:
    """Yield the passages of :func:`split_passages` in batches of bounded size."""
    positions = _passage_positions(words, width)
    for offset in range(0, len(positions[0]), PASSAGES_AT_ONCE):
        yield _build_passages(
            words,
            width,
            *(column[offset : offset + PASSAGES_AT_ONCE] for column in positions)
        )


def _passage_positions(words: Terms, width: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(words.offsets)
    stride = width // 2
    text_ids, passage_indices = segment_ids_and_positions(
        np.where(lengths > 0, 1 + -(-np.maximum(lengths - width, 0) // stride), 0)
    )
    return text_ids, np.minimum(
        passage_indices * stride, np.maximum(lengths[text_ids] - width, 0)
    )


def _build_passages(
    words: Terms, width: int, text_ids: np.ndarray, starts: np.ndarray
) -> Passages:
    lengths = np.diff(words.offsets)
    offsets = words.offsets[text_ids] + starts
    min_offset = offsets.min(initial=len(words.hashes))
    hashes = words.hashes[min_offset : offsets.max(initial=0) + width]
    term_ids = np.concatenate(
        [
            (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32),
            np.zeros(width, np.int32),
        ]
    )
    terms = np.lib.stride_tricks.sliding_window_view(term_ids, width)[
        offsets - min_offset
    ]
    short_rows = np.flatnonzero(lengths[text_ids] < width)
    terms[short_rows] = np.where(
        np.arange(width) < lengths[text_ids[short_rows], None], terms[short_rows], -1
    )
    terms.sort(axis=1)

    is_first = np.ones(terms.size, bool)
    np.not_equal(terms.ravel()[1:], terms.ravel()[:-1], out=is_first[1:])
    is_first[::width] = True
    counts = is_first.astype(np.int32).reshape(terms.shape)
    duplicate_indices = np.flatnonzero(~is_first)
    run_starts = np.flatnonzero(is_first[duplicate_indices - 1])
    counts.ravel()[duplicate_indices[run_starts] - 1] += np.diff(
        run_starts, append=len(duplicate_indices)
    )
    counts[short_rows, 0] = 0
    return Passages(text_ids, starts, np.maximum(terms, 0), counts)


def compute_idf(docs: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the square root of each term's IDF, computed over all passages, and the number of passages.

    The square root gives common words enough weight to match a paraphrase that omits the rare ones.
    """

    def count_passage_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(N_TERMS + 1, np.int64)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            for passages in iter_passage_batches(hash_terms(chunk["text"]), width):
                np.add.at(totals, passages.terms[passages.counts > 0], 1)
                totals[-1] += len(passages.terms)
        return totals

    totals = sum_arrays(
        select_sanitized_text(docs), count_passage_frequencies, (N_TERMS + 1,)
    )
    return np.sqrt(np.log((totals[-1] + 2) / (totals[:-1] + 1))).astype(
        np.float32
    ), int(totals[-1])


def build_term_column_map(texts: DataFrame) -> np.ndarray:
    """Map each term in the texts to a 1-based matrix column, and all other terms to column 0.

    Terms share columns once the ``MAX_COLUMNS`` limit is reached.
    """

    def mark_used_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        is_used = np.zeros(N_TERMS, bool)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            is_used[hash_terms(chunk["text"]).hashes >> np.uint64(64 - TERM_BITS)] = (
                True
            )
        return is_used

    is_used = (
        sum_arrays(
            select_sanitized_text(texts), mark_used_terms, (N_TERMS,), np.float32
        )
        > 0
    )
    return np.where(is_used, 1 + (is_used.cumsum() - 1) % (MAX_COLUMNS - 1), 0).astype(
        np.int16
    )


def passage_vectors(
    docs: DataFrame, idf: np.ndarray, columns: np.ndarray, width: int
) -> DataFrame:
    """Return one sparse ``(terms, weights)`` row per passage.

    Vectors are L2-normalised before the weights of out-of-vocabulary terms (column 0) are set to zero.
    """

    def vectorize(chunk: pa.RecordBatch) -> tuple[np.ndarray, Arrays]:
        passages = split_passages(hash_terms(chunk["text"]), width)
        column_ids = columns.take(passages.terms)
        return passages.owners, {
            "terms": column_ids,
            "weights": passages.weights(idf) * (column_ids > 0),
        }

    return flat_map_texts(
        docs, vectorize, "terms array<int>, weights array<float>", (), CHUNK_BYTES
    )


def passage_gram_matrix(
    docs: DataFrame, idf: np.ndarray, columns: np.ndarray, width: int
) -> np.ndarray:
    """Compute the Gram matrix A'A in a single scan, where A is the matrix of all :func:`passage_vectors`.

    Suitable for up to ``GRAM_COLUMNS`` columns.
    """
    n_columns = int(columns.max()) + 1
    row_starts = np.arange(n_columns + 1).cumsum()

    def accumulate_lower_triangle(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        triangle = np.zeros(row_starts[-1])
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            for passages in iter_passage_batches(hash_terms(chunk["text"]), width):
                column_ids = columns.take(passages.terms)
                is_valid = (column_ids > 0) & (passages.counts > 0)
                valid_indices = np.flatnonzero(is_valid)
                sizes = is_valid.sum(axis=1)
                column_ids = column_ids.take(valid_indices)
                weights = passages.weights(idf).take(valid_indices).astype(float)
                for size in np.unique(sizes[sizes > 0]):
                    # Column ids ascend within a passage, so all of these entries lie in the lower triangle.
                    positions, (tril_rows, tril_cols) = sizes.cumsum()[
                        sizes == size
                    ] + np.c_[-size:0], np.tril_indices(size)
                    indices = column_ids.take(positions)
                    values = weights.take(positions)
                    packed_indices = (
                        row_starts.take(indices)[tril_rows] + indices[tril_cols]
                    )
                    np.add.at(
                        triangle,
                        packed_indices.ravel(),
                        (values[tril_rows] * values[tril_cols]).ravel(),
                    )
        return triangle

    triangle = sum_arrays(
        select_sanitized_text(docs),
        accumulate_lower_triangle,
        (int(row_starts[-1]),),
        np.float32,
    )
    gram = np.zeros((n_columns, n_columns), np.float32)
    is_lower = np.tri(n_columns, dtype=bool)
    gram[is_lower] = gram.T[is_lower] = triangle
    return gram


def project(terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply sparse rows by a dense matrix, in tiles small enough to fit in the CPU cache."""
    product = np.empty((len(terms), 1, basis.shape[1]), np.float32)
    for start in range(0, len(terms), TILE_SIZE):
        rows = slice(start, start + TILE_SIZE)
        np.matmul(
            weights[rows, None, :], basis.take(terms[rows], axis=0), out=product[rows]
        )
    return product[:, 0]


def max_projections(
    terms: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return the row-wise maximum of :func:`project`.

    Out-of-vocabulary terms (column 0) are skipped if their row of ``basis`` is all zeros.
    """
    is_nonzero = (weights != 0) & ((terms > 0) | basis[0].any())
    row_max = np.zeros(len(terms), np.float32)
    sizes = is_nonzero.sum(axis=1)
    nonzero_indices = np.flatnonzero(is_nonzero)
    terms = terms.take(nonzero_indices).astype(np.intp)
    weights = weights.take(nonzero_indices)
    ends = sizes.cumsum()
    for size in np.unique(sizes[sizes > 0]):
        rows, step = np.flatnonzero(sizes == size), max(
            CACHED_VALUES // (size * basis.shape[1]), 1
        )
        positions = ends[rows, None] + np.arange(-size, 0)
        indices = terms.take(positions)
        values = weights.take(positions)[:, None]
        for tile in (slice(start, start + step) for start in range(0, len(rows), step)):
            row_max[rows[tile]] = (
                values[tile] @ basis.take(indices[tile], axis=0)
            ).max(axis=(1, 2))
    return row_max


def randomized_svd(
    rows: DataFrame,
    rank: int,
    seed: int,
    n_columns: int = MAX_COLUMNS,
    n_passes: int = 2,
    gram: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` singular values and right singular vectors of the matrix A of ``(terms, weights)`` rows.

    Uses the randomised range finder of Halko, Martinsson and Tropp (2011). Each pass multiplies a basis, initially
    random, by A'A: each task computes the product for its partition, and the results are summed. The rows are scanned
    ``n_passes + 1`` times. Tasks generate the initial basis from the seed; later bases are broadcast in half
    precision. Additional rows of A can be supplied as their Gram matrix, ``gram``.
    """
    width = rank + OVERSAMPLING
    basis = partial(_random_basis, (n_columns, width), seed)
    for _ in range(n_passes):
        sketch = _sum_over_rows(rows, basis, _add_back_projection, (n_columns, width))
        if gram is not None:
            sketch += gram @ basis()
        tiles = (tile.astype(np.float64) for tile in np.array_split(sketch, 16))
        values, vectors = _principal_axes(sum(tile.T @ tile for tile in tiles))
        orthonormal = (sketch @ (vectors / values).astype(np.float32)).astype(
            np.float16
        )
        basis = partial(np.asarray, orthonormal, np.float32)
        width = len(values)
        if not width:
            return values, basis()
    reduced_gram = _sum_over_rows(rows, basis, _add_gram_matrix, (width, width))
    values, vectors = _principal_axes(
        reduced_gram if gram is None else reduced_gram + basis().T @ (gram @ basis())
    )
    return values[:rank], basis() @ vectors[:, :rank].astype(np.float32)


def _random_basis(shape: tuple[int, int], seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(shape, np.float32)


def _sum_over_rows(
    rows: DataFrame,
    basis: Callable[[], np.ndarray],
    add: Callable[..., None],
    shape: tuple[int, int],
) -> np.ndarray:
    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for start in range(0, len(batch), 4 * TILE_SIZE):
                terms, weights = map(
                    to_numpy, batch.slice(start, 4 * TILE_SIZE).columns
                )
                add(total, terms, weights, project(terms, weights, broadcast_basis()))
        return total

    with WorkerCachedBroadcast(rows.sparkSession, basis) as broadcast_basis:
        return sum_arrays(
            rows.select("terms", "weights"), aggregate_partition, shape, np.float32
        )


def _add_back_projection(
    total: np.ndarray, terms: np.ndarray, weights: np.ndarray, projected: np.ndarray
) -> None:
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    transposed = np.zeros((len(unique_terms), len(terms)), np.float32)
    np.add.at(transposed, (inverse, np.arange(len(terms))[:, None]), weights)
    total[unique_terms] += transposed @ projected


def _add_gram_matrix(
    total: np.ndarray, _terms: np.ndarray, _weights: np.ndarray, projected: np.ndarray
) -> None:
    total += projected.T @ projected


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Recover the singular values, in descending order, and right singular vectors from a Gram matrix.

    Components too small to distinguish from rounding error are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    significant = np.flatnonzero(eigenvalues > max(eigenvalues[-1], 0) * 1e-11)[::-1]
    return np.sqrt(eigenvalues[significant]), eigenvectors[:, significant]
