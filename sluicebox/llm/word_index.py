"""Inverted indexes for phrase and proximity search, with no false negatives."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sluicebox.llm.words import hash_slots, segment_ids_and_positions, mix_hash

MIN_PREFIX_MATCHES = 5


class Postings:
    """An inverted index from 64-bit keys to owner ids."""

    def __init__(self, keys: np.ndarray, owner_ids: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = owner_ids[order]
        self._bits = len(keys).bit_length() + 5
        self._taken = np.zeros(2**self._bits, bool)
        self._taken[hash_slots(keys, self._bits)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``keys`` that match the index and their owner ids, with one entry per owner."""
        candidates = np.flatnonzero(self._taken.take(hash_slots(keys, self._bits)))
        distinct, inverse = np.unique(keys[candidates], return_inverse=True)
        start, stop = (
            self._keys.searchsorted(distinct, side)[inverse]
            for side in ("left", "right")
        )
        hits, posting_offsets = segment_ids_and_positions(stop - start)
        return candidates[hits], self._owners[start[hits] + posting_offsets]


class PhraseIndex:
    """An index of ``(owner id, word hashes)`` phrases, each ``length`` words long."""

    def __init__(self, phrases: Sequence[tuple[int, np.ndarray]], length: int):
        self._length = length
        keys = self._phrase_keys(
            np.concatenate([word_hashes for _, word_hashes in phrases])
        )[::length]
        self._postings = Postings(keys, np.array([owner_id for owner_id, _ in phrases]))

    def find(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and owner id of each phrase match."""
        return self._postings.find(self._phrase_keys(word_hashes))

    def _phrase_keys(self, word_hashes: np.ndarray) -> np.ndarray:
        keys = word_hashes
        for offset in range(1, self._length):
            keys = mix_hash(keys[:-1]) + word_hashes[offset:]
        return keys


class WordBag(NamedTuple):
    """A bag of word hashes that matches if at least ``needed`` of them occur within a window of ``span`` words."""

    owner: int
    words: np.ndarray
    needed: int
    span: int


class OverlapIndex:
    """Finds candidate text windows that may match a word bag, using prefix filtering.

    A window missing at most m words of a bag contains at least k of its first m + k words. Only that prefix is indexed,
    so a bag should list its rarest words first. The word order and k affect only the false positive rate.
    """

    def __init__(self, bags: Sequence[WordBag]):
        bag_params = [
            (bag.owner, min(bag.needed, MIN_PREFIX_MATCHES), bag.span) for bag in bags
        ]
        self._owners, self._witnesses, self._spans = (
            np.array(bag_params, int).reshape(-1, 3).T
        )
        prefixes = [
            np.unique(bag.words[: len(bag.words) - bag.needed + MIN_PREFIX_MATCHES])
            for bag in bags
        ]
        bag_ids, _ = segment_ids_and_positions(
            np.array([len(prefix) for prefix in prefixes], int)
        )
        self._postings = Postings(
            np.concatenate([np.empty(0, np.uint64), *prefixes]), bag_ids
        )

    def find(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return at least one position in each candidate window, along with the owner id of its bag."""
        positions, bag_ids = self._postings.find(word_hashes)
        bag_ids, positions = np.divmod(
            np.sort(bag_ids * len(word_hashes) + positions), len(word_hashes)
        )
        last = np.arange(len(bag_ids)) + self._witnesses[bag_ids] - 1
        first = np.flatnonzero(last < len(bag_ids))
        last = last[first]
        candidates = first[
            (bag_ids[last] == bag_ids[first])
            & (positions[last] - positions[first] < self._spans[bag_ids[first]])
        ]
        return positions[candidates], self._owners[bag_ids[candidates]]
