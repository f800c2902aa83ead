"""Threshold retrieval from an inverted index using block-max WAND, vectorized across queries.

Implements Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), with
a fixed threshold in place of the k-th best score.
"""

import numpy as np

from mirrorproof.llm.arrays import find_run_offsets, expand_run_lengths

BLOCK_POSTINGS = 16

# Fixed-point scale for weights, so rounding errors cannot push an upper bound below a score.
WEIGHT_UNITS = 1 << 20

# Slots per term in the hash filter that rejects most unknown terms before the binary search.
FILTER_SLOTS = 16


class InvertedIndex:
    """Postings sorted by term and entry, with the last entry and maximum weight of each block.

    Each posting list ends in a zero-weight sentinel for entry ``self.end``, which stops cursors.
    """

    def __init__(self, hashes: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        self.hashes, terms = np.unique(hashes, return_inverse=True)
        self.filter = np.zeros(
            1 << (FILTER_SLOTS * len(self.hashes)).bit_length(), bool
        )
        self.filter[self.hashes & (len(self.filter) - 1)] = True

        self.end = int(entries.max(initial=-1)) + 1
        term_ids = np.arange(len(self.hashes))
        keys = np.concatenate(
            (self._key(terms, entries), self._key(term_ids, self.end))
        )
        quantized = np.concatenate(
            (np.ceil(weights * WEIGHT_UNITS).astype(np.int64), 0 * term_ids)
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.weights = quantized[order]
        terms, self.entries = np.divmod(self.keys, self.end + 1)

        list_offsets = find_run_offsets(terms)
        block_offsets = find_run_offsets(
            terms, expand_run_lengths(np.diff(list_offsets))[1] // BLOCK_POSTINGS
        )
        self.list_max = np.maximum.reduceat(self.weights, list_offsets[:-1])
        self.block_max = np.maximum.reduceat(self.weights, block_offsets[:-1])
        self.block_keys, self.block_last = (
            self.keys[block_offsets[1:] - 1],
            self.entries[block_offsets[1:] - 1],
        )
        self.first_entries = self.entries[list_offsets[:-1]]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the ``hashes`` that are in the index."""
        positions = np.flatnonzero(self.filter[hashes & (len(self.filter) - 1)])
        terms = np.searchsorted(self.hashes, hashes[positions], "right") - 1
        is_indexed = self.hashes[terms] == hashes[positions]
        return positions[is_indexed], terms[is_indexed]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, entry and score of every match that scores at least ``threshold``.

        ``queries`` and ``terms`` are parallel arrays; a term counts once per query. Each pair gets
        a cursor, and each iteration runs one WAND step for every query that has a pivot.
        """
        min_score = max(int(np.ceil(threshold * WEIGHT_UNITS)), 1)
        cursors = np.sort(queries * len(self.hashes) + terms)
        query, term = np.divmod(
            cursors[find_run_offsets(cursors)[:-1]], max(len(self.hashes), 1)
        )
        entry = self.first_entries[term]
        matches = [np.empty((3, 0), np.int64)]
        while len(query):
            query, term, entry, pivot = self._pivots(query, term, entry, min_score)
            starts = find_run_offsets(query)[:-1]
            query_idx = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(query))
            )
            prefix = np.flatnonzero(entry <= pivot)
            prefix_query_idx = query_idx[prefix]
            prefix_starts = find_run_offsets(query_idx[prefix])[:-1]
            pivot_keys = self._key(term[prefix], pivot[prefix])

            # Upper-bound the pivot's score from the block maxima, without reading any postings.
            block = np.searchsorted(self.block_keys, pivot_keys)
            is_candidate = (
                np.add.reduceat(self.block_max[block], prefix_starts) >= min_score
            )
            to_score = np.flatnonzero(is_candidate[prefix_query_idx])
            posting = np.searchsorted(self.keys, pivot_keys[to_score])
            term_scores = self.weights[posting] * (
                self.keys[posting] == pivot_keys[to_score]
            )
            score = np.bincount(
                prefix_query_idx[to_score], term_scores, len(starts)
            ).astype(np.int64)
            matches.append(
                np.stack((query[starts], pivot[starts], score))[:, score >= min_score]
            )

            # If the bound is too low, no entry can match until a block ends or the next cursor's
            # entry is reached, so skip ahead to that point.
            skip_targets = entry.copy()
            skip_targets[prefix] = np.minimum(self.block_last[block] + 1, self.end)
            target = np.where(
                is_candidate,
                pivot[starts] + 1,
                np.minimum.reduceat(skip_targets, starts),
            )
            seek_keys = self._key(term[prefix], target[prefix_query_idx])
            entry[prefix] = self.entries[np.searchsorted(self.keys, seek_keys)]
        query, entry, score = np.hstack(matches)
        return query, entry, score / WEIGHT_UNITS

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, entry: np.ndarray, min_score: int
    ):
        """Sort each query's cursors and find the first entry that could reach ``min_score``.

        Returns the cursors with their query's pivot, dropping exhausted cursors and queries.
        """
        order = np.flatnonzero(entry < self.end)
        order = order[np.argsort(self._key(query[order], entry[order]))]
        query = query[order]
        term = term[order]
        entry = entry[order]
        offsets = find_run_offsets(query)
        cumulative_bounds = np.concatenate(([0], np.cumsum(self.list_max[term])))
        pivot_idx = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[offsets[:-1]] + min_score
            )
            - 1
        )
        has_pivot = np.repeat(pivot_idx < offsets[1:], np.diff(offsets))
        pivot = entry[np.repeat(pivot_idx, np.diff(offsets))[has_pivot]]
        return query[has_pivot], term[has_pivot], entry[has_pivot], pivot

    def _key(self, group_ids: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return group_ids * (self.end + 1) + entries
