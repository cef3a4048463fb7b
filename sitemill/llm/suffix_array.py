"""Suffix array over one shard of word tokens, with longest-match search for query texts."""

from collections.abc import Iterator

import numpy as np

from sitemill.llm.pieces import slice_by_size
from sitemill.plans.tasks import concat_ranges

_PLACES_AT_ONCE = 2**19


class SuffixArray:
    """Suffix array over `tokens`. `starts` holds the start positions of the suffixes in sorted order.

    Token ids must be in `[0, len(tokens))`, and the last token must be a unique sentinel.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.starts = np.empty(len(tokens), np.int64)
        *_, rank = _prefix_doubling_ranks(tokens)
        self.starts[rank] = np.arange(len(tokens))

    def longest_matches(
        self, query: np.ndarray, item_ids: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return `(position, length, item)` rows for the shard spans that also occur in a query item.

        `query` is the concatenation of the items, each terminated by a negative token. For each query
        token, `item_ids` gives its item and `min_lengths` that item's minimum match length. Matches
        contained in another match of the same item are omitted.

        Each query suffix's minimum-length prefix is located by binary search. Matches are then extended
        in a logarithmic number of steps, so repetitive texts cost no more than others.
        """
        suffixes, low, high = self._search(query, min_lengths)
        if not len(suffixes):
            return np.empty((0, 3), np.int64)
        # An item's suffixes with the same prefix share a range. Deduplicate so it is visited only once.
        range_items, prefix_lengths, low, high = np.unique(
            [item_ids[suffixes], min_lengths[suffixes], low, high], axis=1
        )
        seed_lengths = np.zeros(len(self.tokens), np.int64)
        for length in np.unique(prefix_lengths):
            seed_lengths[
                self.starts[
                    _coverage_mask(
                        len(seed_lengths),
                        low[prefix_lengths == length],
                        high[prefix_lengths == length],
                    )
                ]
            ] = length
        hits = np.flatnonzero(seed_lengths)
        comparator = _SuffixRangeComparator(
            np.concatenate([self.tokens, query]),
            np.concatenate([hits, len(seed_lengths) + suffixes]),
            np.concatenate([seed_lengths[hits], min_lengths[suffixes]]),
        )
        keys = item_ids[suffixes] << 32 | comparator.rank(len(seed_lengths) + suffixes)
        keys, suffixes = np.sort(keys), suffixes[np.argsort(keys)]

        matches = []
        item_offsets = np.append(
            np.flatnonzero(np.diff(range_items, prepend=-1)), len(range_items)
        )
        for item_slice in slice_by_size(
            np.add.reduceat(high - low, item_offsets[:-1]), _PLACES_AT_ONCE
        ):
            ranges = slice(
                item_offsets[item_slice.start], item_offsets[item_slice.stop]
            )
            sizes = (high - low)[ranges]
            match_starts = self.starts[concat_ranges(low[ranges], sizes)]
            match_items, positions = np.divmod(
                np.sort(np.repeat(range_items[ranges], sizes) << 32 | match_starts),
                2**32,
            )
            # A shard suffix has its longest common prefix with one of the item's two adjacent suffixes in sort order.
            insertion_points = np.searchsorted(
                keys, match_items << 32 | comparator.rank(positions)
            )
            lengths = np.zeros_like(positions)
            for adjacent in suffixes.take(
                [insertion_points - 1, insertion_points], mode="clip"
            ):
                lcp_lengths = comparator.common_prefixes(
                    positions, len(seed_lengths) + adjacent
                )
                lengths = np.maximum(
                    lengths, lcp_lengths * (item_ids[adjacent] == match_items)
                )
            is_maximal = (
                np.diff(match_items << 32 | positions + lengths, prepend=-1) > 0
            )
            matches.append(
                np.column_stack([positions, lengths, match_items])[is_maximal]
            )
        return np.concatenate(matches)

    def _search(self, query: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Find query suffixes whose minimum-length prefix is in the shard, with their `[low, high)` ranges."""
        separators = np.flatnonzero(query < 0)
        suffixes = np.flatnonzero(query >= 0)
        suffixes = suffixes[
            separators[np.searchsorted(separators, suffixes)]
            >= suffixes + min_lengths[suffixes]
        ]
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.starts))
        matches, depth = [np.empty((3, 0), np.int64)], 0
        while len(suffixes):
            target_tokens = query[suffixes + depth]
            low = self._first_from(target_tokens, depth, low, high)
            high = self._first_from(target_tokens + 1, depth, low, high)
            ranges = np.stack([suffixes, low, high])[:, low < high]
            depth = depth + 1
            is_complete = min_lengths[ranges[0]] == depth
            matches.append(ranges[:, is_complete])
            suffixes, low, high = ranges[:, ~is_complete]
        return np.hstack(matches)

    def _first_from(
        self, target_tokens: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose token at `depth` is at least the target."""
        while (is_active := low < high).any():
            middle = (low + high) // 2
            is_below = (
                self.tokens.take(
                    self.starts.take(middle, mode="clip") + depth, mode="clip"
                )
                < target_tokens
            )
            low = np.where(is_active & is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


class _SuffixRangeComparator:
    """Compares suffixes that start within the given spans of `tokens`, up to the end of those spans.

    No span may include the last token.
    """

    def __init__(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        is_covered = _coverage_mask(len(tokens), starts, starts + lengths)
        keep_mask = is_covered | np.roll(is_covered, 1)
        self._places = np.cumsum(keep_mask) - 1
        # Replace the token after each span with a unique sentinel.
        compacted = np.where(is_covered, tokens, -1 - np.arange(len(tokens)))[keep_mask]
        dense_ids = np.unique(compacted, return_inverse=True)[1]
        self._levels = [
            rank.astype(np.int32) for rank in _prefix_doubling_ranks(dense_ids)
        ]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return self._levels[-1][self._places[positions]]

    def common_prefixes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffix positions."""
        first, second, lengths = (
            self._places[first],
            self._places[second],
            np.zeros_like(first),
        )
        for level, rank in reversed(list(enumerate(self._levels))):
            lengths += (rank[first + lengths] == rank[second + lengths]) * 2**level
        return lengths


def _prefix_doubling_ranks(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield suffix ranks by their first 1, 2, 4, ... tokens until no ties remain, updating one array in place."""
    rank = tokens.astype(np.int64)
    starts = np.arange(len(tokens))
    tied_indices = np.arange(len(tokens))
    prefix_length = 1
    yield rank
    while len(tied_indices):
        keys = rank[starts] * len(tokens) + rank.take(
            starts + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        starts = starts[order]
        is_group_start = np.diff(keys[order], prepend=-1) > 0
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied_indices, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[is_tied]
        tied_indices = tied_indices[is_tied]
        prefix_length = 2 * prefix_length
        yield rank


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any `[start, end)` interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )
