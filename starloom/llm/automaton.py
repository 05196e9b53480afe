"""A smoothed n-gram model represented as a weighted automaton with failure arcs (Allauzen et al., 2003).

Uses Witten-Bell smoothing (Witten and Bell, 1991): each history adds one pseudo-count per distinct
following word to its observed counts, distributed according to the lower-order model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starloom.llm.texts import argsort_hashes, mix64, sizes_to_offsets

ROOT = 0
LANE_LENGTH = 256


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams of one order. ``prefixes`` and ``suffixes`` are indices into the next lower order."""

    counts: np.ndarray
    followers: np.ndarray
    last_words: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray


class BackoffAutomaton:
    """N-gram automaton whose states are histories and whose arcs are observed n-grams.

    A failure arc backs off to a history one word shorter. The root has an arc for every word, weighted
    by ``unigram_probs``. ``ngrams_by_order[k]`` holds the n-grams of order ``k + 1``, where unigram ``i``
    is word ``i``. All weights are log10.
    """

    def __init__(
        self, ngrams_by_order: Sequence[Ngrams], unigram_probs: np.ndarray
    ) -> None:
        self._order = len(ngrams_by_order)
        self._n_words = len(unigram_probs)
        labels, weights, targets = [], [], []
        failure_targets = [np.array([ROOT])]
        failure_weights = [np.zeros(1)]
        probs = unigram_probs
        prev_state_offset = ROOT
        state_offset = ROOT + 1
        for order, ngrams in enumerate(ngrams_by_order, 1):
            if order > 1:
                history_counts = ngrams_by_order[order - 2].counts[ngrams.prefixes]
                pseudo_counts = np.maximum(ngrams_by_order[order - 2].followers, 1)[
                    ngrams.prefixes
                ]
                probs = (ngrams.counts + pseudo_counts * probs[ngrams.suffixes]) / (
                    history_counts + pseudo_counts
                )
            states = prev_state_offset + ngrams.suffixes
            if order < self._order:
                pseudo_counts = np.maximum(ngrams.followers, 1)
                failure_targets.append(states)
                failure_weights.append(
                    np.log10(pseudo_counts / (ngrams.counts + pseudo_counts))
                )
                states = state_offset + np.arange(len(states))
            has_arc = (ngrams.counts > 0) | (order == 1)
            labels.append(
                (
                    (prev_state_offset + ngrams.prefixes) * self._n_words
                    + ngrams.last_words
                )[has_arc]
            )
            weights.append(np.log10(probs[has_arc]))
            targets.append(states[has_arc])
            prev_state_offset = state_offset
            state_offset = state_offset + len(states)
        self._arcs = _ArcTable(np.concatenate(labels))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failure_targets)
        self._failure_weights = np.concatenate(failure_weights)

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word in a left-to-right traversal.

        A state depends only on the previous ``order - 1`` words, so the sequence is split into lanes that
        each start that many words early, and all lanes advance together in vectorized steps.
        """
        starts = np.arange(0, len(word_ids), LANE_LENGTH)
        states = np.full(len(starts), ROOT)
        log_probs = np.empty((len(starts), LANE_LENGTH))
        for step in range(1 - self._order, LANE_LENGTH):
            weights = self._advance(states, word_ids.take(starts + step, mode="clip"))
            if step < 0:
                states[starts + step < 0] = ROOT
            else:
                log_probs[:, step] = weights
        return log_probs.ravel()[: len(word_ids)]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word per lane, following failure arcs as needed. Return the weights."""
        weights = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            current_states = states[active_lanes]
            arcs, found = self._arcs.find(
                current_states * self._n_words + word_ids[active_lanes]
            )
            weights[active_lanes] += np.where(
                found, self._weights[arcs], self._failure_weights[current_states]
            )
            states[active_lanes] = np.where(
                found, self._targets[arcs], self._failures[current_states]
            )
            active_lanes = active_lanes[~found]
        return weights


class _ArcTable:
    """Hash index from labels to arcs. The hashes are sorted, and their high bits select where probing starts."""

    def __init__(self, labels: np.ndarray) -> None:
        keys = mix64(labels.view(np.uint64))
        n_bits = len(labels).bit_length()
        order = argsort_hashes(keys)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._arcs = np.append(order, 0)
        self._shift = np.uint64(64 - n_bits)
        self._starts = sizes_to_offsets(
            np.bincount((self._keys >> self._shift).view(np.int64))
        ).astype(np.int32)

    def find(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an arc index for each label and a mask of the labels found. Indices for misses are arbitrary."""
        query_keys = mix64(labels.view(np.uint64))
        positions = self._starts[(query_keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        while (should_advance := self._keys[positions] < query_keys).any():
            positions += should_advance
        return self._arcs[positions], self._keys[positions] == query_keys
