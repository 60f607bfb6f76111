"""Compute the exact token count of every prefix of a text under a SentencePiece BPE model, by dynamic programming.

Truncating a text changes the merges at its end, so these counts cannot be derived from a single encoding. However, a
sequence of pieces is a valid BPE encoding if and only if each adjacent pair is (Berglund and van der Merwe 2023). Of
the pieces that end at a position, exactly one can therefore follow the last piece of the preceding prefix, and

    count[i] = count[i - len(last[i])] + 1.

Texts are split between bytes that are never adjacent within a piece, and each distinct short segment is solved once.
"""

import functools
import itertools
from collections.abc import Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.tasks import Arrays, WorkerCachedBroadcast, map_texts
from sluicebox.llm.words import WordCache, wrap_texts, lengths_to_offsets, utf8_bytes

SPACE_MARKER = "\u2581"
SEPARATOR = "\0"
MAX_CACHED_PAIRS = 2**18
CHUNK_BYTES = 2**20


def count_tokens(
    docs: DataFrame,
    model_file: str,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``chars_within``, the longest prefix length within each budget.

    With ``keep_table``, ``prefix_tokens`` stores the count for every prefix length starting at 0, so later queries
    only need :func:`tokens_in_prefix` and :func:`longest_prefix`. Lengths are in code points. BOS and EOS tokens are
    not counted, and special tokens are treated as plain text. Null and empty texts have 0 tokens. Duplicate rows are
    preserved, extra columns are ignored, and empty input returns an empty result. No shuffle is required.
    """
    if min(budgets, default=0) < 0:
        raise ValueError("a budget cannot be negative")
    model = Path(model_file).read_bytes()
    _require_plain_bpe(sentencepiece.SentencePieceProcessor(model_proto=model))
    counter = WorkerCachedBroadcast(
        docs.sparkSession, lambda: PrefixTokenCounter(model)
    )

    def count_chunk(chunk: pa.RecordBatch) -> Arrays:
        counts, offsets = counter().tables(chunk["text"])
        max_lengths = np.zeros((len(chunk), len(budgets)), np.int64)
        for i, budget in enumerate(budgets):
            within_budget = np.flatnonzero(counts <= budget)
            max_lengths[:, i] = (
                within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
                - offsets[:-1]
            )
        return {
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": counts[offsets[1:] - 1],
            "chars_within": max_lengths,
            "prefix_tokens": pa.ListArray.from_arrays(offsets, counts),
        }

    schema = (
        "n_bytes long, n_tokens long, chars_within array<long>"
        + ", prefix_tokens array<int>" * keep_table
    )
    return map_texts(docs, count_chunk, schema, chunk_bytes=CHUNK_BYTES)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Look up the token count of a text truncated to ``n_chars`` in its stored prefix counts."""
    return F.get(prefix_tokens, F.least(n_chars, F.size(prefix_tokens) - 1).cast("int"))


def longest_prefix(prefix_tokens: Column, budget: Column) -> Column:
    """Return the longest prefix length within ``budget``. Scans all counts, as completing a word can lower them."""
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, length: F.when(count <= budget, length)
        )
    )


class PrefixTokenCounter:
    """Computes prefix token counts for one model by dynamic programming."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._endings = ahocorasick.Automaton()
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[:, 0x80:0xC0] = True
        self._letters = set()
        for piece_id in range(processor.get_piece_size()):
            if (
                processor.is_byte(piece_id)
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            ):
                continue
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if len(piece) == 1:
                self._letters.add(piece)
                continue
            self._endings.add_word(piece, (piece, len(piece) - 1, piece_id))
            for pair in itertools.pairwise(piece.encode()):
                self._adjacent[pair] = True
        self._endings.make_automaton()
        self._ends_in = functools.lru_cache(MAX_CACHED_PAIRS)(
            lambda pair: processor.encode(SEPARATOR + pair)[-1]
        )
        self._steps = WordCache(self._solve)

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts of all prefixes of all texts, including empty prefixes, and the per-text offsets."""
        padded = wrap_texts(pc.replace_substring(texts, SPACE_MARKER, " "), before=" ")
        data, starts = utf8_bytes(padded)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = segments.dictionary_encode()

        deltas = (
            self._steps(encoded.dictionary)
            .take(encoded.indices)
            .flatten()
            .to_numpy()
            .astype(np.int32)
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        counts = np.cumsum(deltas, out=deltas)
        # The model prepends a space only to non-empty texts.
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _solve(self, segments: pa.Array) -> pa.Array:
        """Return the change in token count at each character of each segment."""
        text = SEPARATOR.join(["", *segments.to_numpy(zero_copy_only=False)])
        last_pieces = list(text)
        resolved_end = -1
        last_token_id = self._ends_in
        for end, (piece, end_offset, piece_id) in self._endings.iter(text):
            if (
                end != resolved_end
                and last_token_id(last_pieces[end - end_offset - 1] + piece) == piece_id
            ):
                last_pieces[end], resolved_end = piece, end

        counts, vocab_chars = [0], self._letters
        for piece in last_pieces:
            counts.append(
                counts[-len(piece)]
                + (1 if len(piece) > 1 or piece in vocab_chars else len(piece.encode()))
            )
        offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        deltas = np.delete(np.diff(counts), offsets[:-1] + np.arange(len(segments)))
        return pa.ListArray.from_arrays(offsets, pa.array(deltas, pa.int16()))


def _require_plain_bpe(processor: sentencepiece.SentencePieceProcessor) -> None:
    probe = " A\u0301  \ufb01\t\n"
    preserves_text = processor.normalize(probe) == f" {probe}".replace(
        " ", SPACE_MARKER
    )
    if not preserves_text or not processor.is_byte(processor.encode(SEPARATOR)[-1]):
        raise ValueError(
            "prefix counts need a BPE model with byte fallback that does not normalise its input"
        )
