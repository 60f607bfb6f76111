"""Encode chunks of texts to token ids with the ``tokenizers`` library, caching the encoding of each word.

The tokenizer is probed to check that per-word caching is safe. If its output depends on context across whitespace,
whole texts are encoded instead.
"""

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sluicebox.llm.words import WordCache, split_words

PROBE_WORDS = (
    "The",
    "it's",
    "12",
    "3.",
    "-",
    "\N{COMBINING ACUTE ACCENT}e",
    "中",
    "end",
)

# Visible characters in the Latin blocks. None combines with an adjacent character under Unicode normalization.
LATIN_CHARS = [chr(code) for code in (*range(0x21, 0x7F), *range(0xA1, 0x250))]


class TextEncoder:
    """Produces the same ids as the tokenizer's ``encode`` without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str, id_type: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._spellings = {}
        self._endings = {"": []}
        self._by_word = None
        if self._is_wordwise():
            self._learn_plain_words()
            self._by_word = WordCache(self._encode_each)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count per text."""
        if self._by_word is None:
            encoded = self._encode_each(texts)
            return (
                encoded.flatten().to_numpy(),
                encoded.value_lengths().to_numpy().astype(np.int64),
            )
        words = split_words(texts)
        encoded = self._by_word(words.distinct)
        return encoded.take(words.index).flatten().to_numpy(), words.sums(
            encoded.value_lengths().to_numpy()
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, calling the model directly for plain words (letters plus at most one trailing symbol)."""
        letters = "".join(map(chr, self._spellings))
        suffix_ids = self._endings
        tokenize = self._tokenizer.model.tokenize
        match_leading_letters = re.compile(
            f"[{re.escape(letters)}]*" if letters else ""
        ).match
        ids, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False).tolist():
            n_letters = match_leading_letters(text).end()
            if n_letters and text[n_letters:] in suffix_ids:
                ids += [
                    token.id
                    for token in tokenize(text[:n_letters].translate(self._spellings))
                ]
                ids += suffix_ids[text[n_letters:]]
            else:
                ids += self._ids(text)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.array(offsets), np.array(ids, self._id_type))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces that the tokenizer passes to its model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    def _is_wordwise(self) -> bool:
        word_ids = [token_id for word in PROBE_WORDS for token_id in self._ids(word)]
        probes = (sep.join(["", *PROBE_WORDS, ""]) for sep in (*" \t\n\v\f\r", "  "))
        return all(token.split() == [token] for token in self._added) and all(
            self._ids(text) == word_ids for text in probes
        )

    def _learn_plain_words(self) -> None:
        """Find the letters that do not split a piece, their model-level forms, and the symbols that end a piece."""
        pieces_by_char = {
            char: self._pieces(f"a{char}a") for char in LATIN_CHARS if char.isalpha()
        }
        char_map = {
            ord(char): pieces[0][1:-1]
            for char, pieces in pieces_by_char.items()
            if len(pieces) == 1
        }
        is_single_piece = self._pieces("".join(map(chr, char_map))) == [
            "".join(char_map.values())
        ]
        if is_single_piece and all(
            len(re.findall(r"[\W\d_]", token)) > 1 for token in self._added
        ):
            self._spellings = char_map
            suffixes = (
                char
                for char in LATIN_CHARS
                if self._pieces(f"a{char}") == ["a", *self._pieces(char)]
            )
            self._endings |= {char: self._ids(char) for char in suffixes}
