"""Adaptive prefix filtering to generate candidate pairs for a set similarity join.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?", SIGMOD 2012. Similar sets share at
least one of their rarest tokens. Each token added to the prefixes raises the required prefix overlap
by one, which means more postings to scan but fewer candidates to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firstsight.llm.shingles import estimate_document_frequency

_TOKENS_PER_CHUNK = 4096


@dataclass(frozen=True)
class PrefixScheme:
    """Matches non-empty sets whose Jaccard similarity, as a percentage, is at least ``percent``."""

    percent: int
    max_matches: int = 8

    def basic_prefix(self, tokens: np.ndarray) -> np.ndarray:
        """Return the prefix of rarest tokens, of which matching sets share at least one."""
        min_overlap = -(-self.percent * len(tokens) // 100)
        return tokens[: len(tokens) - min_overlap + 1]

    def adaptive_prefix(self, tokens: np.ndarray) -> np.ndarray:
        """Return the prefix whose number of required matches minimizes the estimated cost.

        Scanning costs one step per document that contains a prefix token. Requiring m matches leaves
        at most one candidate per m scan steps, and verifying a candidate costs one step per token.
        """
        basic_length = len(self.basic_prefix(tokens))
        doc_frequencies = estimate_document_frequency(
            tokens[: basic_length + self.max_matches - 1]
        )
        scan_costs = np.cumsum(np.maximum(doc_frequencies - 1, 0))[basic_length - 1 :]
        n_candidates = np.minimum(
            scan_costs[0], scan_costs / np.arange(1, len(scan_costs) + 1)
        )
        return tokens[
            : basic_length + np.argmin(scan_costs + len(tokens) * n_candidates)
        ]

    def candidates(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return an upper triangular mask of the pairs that share enough prefix tokens.

        Any common token not shared by the prefixes comes after the prefix that ends first, so the
        longer of the two suffixes is an upper bound on the remaining overlap.
        """
        prefixes = [self.adaptive_prefix(tokens) for tokens in sets]
        sizes = np.array([len(tokens) for tokens in sets])
        suffix_sizes = sizes - [len(prefix) for prefix in prefixes]
        max_overlaps = _count_shared_tokens(prefixes) + np.maximum.outer(
            suffix_sizes, suffix_sizes
        )
        max_overlaps = np.minimum(max_overlaps, np.minimum.outer(sizes, sizes))
        return np.triu(self._is_enough(max_overlaps, np.add.outer(sizes, sizes)), 1)

    def links(
        self, sets: list[np.ndarray], roots: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Verify candidates and yield (set index, indices of later matches, Jaccard similarities).

        Pairs with equal ``roots`` are skipped, and the caller may merge roots between yields.
        """
        candidates = self.candidates(sets)
        if not candidates.any():
            return
        sizes = np.array([len(tokens) for tokens in sets])
        unique_tokens, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
        encoded_sets = np.split(token_ids, np.cumsum(sizes))
        probe_mask = np.zeros(len(unique_tokens), np.int64)
        for probe in np.flatnonzero(candidates.any(axis=1)):
            others = np.flatnonzero(candidates[probe] & (roots != roots[probe]))
            if not len(others):
                continue
            probe_mask[encoded_sets[probe]] = 1
            hits = probe_mask[np.concatenate([encoded_sets[other] for other in others])]
            probe_mask[encoded_sets[probe]] = 0
            overlaps = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others])
            summed_sizes = sizes[probe] + sizes[others]
            is_match = self._is_enough(overlaps, summed_sizes)
            yield probe, others[is_match], (overlaps / (summed_sizes - overlaps))[
                is_match
            ]

    def _is_enough(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (summed_sizes - overlaps)


def _count_shared_tokens(prefixes: list[np.ndarray]) -> np.ndarray:
    """Count the tokens shared by each pair of different prefixes."""
    rows = np.repeat(np.arange(len(prefixes)), [len(prefix) for prefix in prefixes])
    _, tokens, counts = np.unique(
        np.concatenate(prefixes), return_inverse=True, return_counts=True
    )
    is_repeated = (counts > 1)[tokens]
    rows = rows[is_repeated]
    columns = (np.cumsum(counts > 1) - 1)[tokens[is_repeated]]
    n_columns = np.count_nonzero(counts > 1)
    overlaps = np.zeros((len(prefixes), len(prefixes)), np.int64)
    for start in range(0, n_columns, _TOKENS_PER_CHUNK):
        incidence = np.zeros(
            (len(prefixes), min(_TOKENS_PER_CHUNK, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _TOKENS_PER_CHUNK)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
