"""Build the suffix and longest common prefix (LCP) arrays of a shard by external induced sorting.

Follows Bingmann, Fischer and Osipov ("Inducing suffix and LCP arrays in external memory", 2013).
A suffix is *S-type* (``rising``) if it is smaller than the next one, and *L-type* otherwise. An
S-type suffix preceded by an L-type one is *leftmost S-type*, or LMS (``valleys``). LMS suffixes
are sorted recursively. An ascending scan then induces the L-type suffixes and a descending scan
the S-type ones: each suffix popped from a priority queue pushes its predecessor in the text,
along with an LCP value.

The (suffix, LCP) tuples are stored only in disk-backed queues and the result is streamed, so
neither the suffix array nor the LCP array is ever fully in memory. The text itself is. To allow
NumPy vectorisation, each priority is a bucket covering a range of symbols, and its tuples are
popped as a block.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from haulsight.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
)
from haulsight.llm.spill_queue import SpillConfig, SpillQueue

BLOCK_SUFFIXES = 32_768

# Placeholder LCP for a tuple whose neighbour was not in the same block.
_UNKNOWN = -1

# Tie-break order for suffixes with the same first symbol: popped from the queue, induced within
# the current block, then passed to the scan as seeds.
_QUEUED, _CHAINED, _GIVEN = range(3)

# Maximum number of symbols compared per step: for one suffix pair, and across all pairs.
_WIDEST_STEP, _STEP_CELLS = 256, 2**22


class SuffixBlock(NamedTuple):
    """Sorted suffixes, each with the previous one (``before``) and their LCP (``common``)."""

    suffixes: np.ndarray
    before: np.ndarray
    common: np.ndarray
    induced: np.ndarray


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table of power-of-two windows."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level, (prev_row, next_row) in enumerate(pairwise(table)):
        np.minimum(
            prev_row[: -(2**level)], prev_row[2**level :], out=next_row[: -(2**level)]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )


def _chain_order(keys: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
    """Return the indices that sort a block of chain heads followed by their chained suffixes.

    There is one head per entry of ``chain_lengths``. Heads with equal keys keep their order. Ties
    between chained suffixes are broken by the ranks of their successors, using prefix doubling.
    """
    order = _stable_argsort(keys)
    num_heads = len(chain_lengths)
    if num_heads == len(keys):
        return order
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = _run_starts(run_start_mask(sorted_keys) | (order < num_heads))
    tied = np.arange(num_heads, len(keys))
    head_idx = lengths_to_parent_indices(chain_lengths)
    step = 1
    chain_ends = num_heads + lengths_to_offsets(chain_lengths)[1:]
    while len(tied):
        successors = np.where(tied + step < chain_ends[head_idx], tied + step, head_idx)
        rank_pairs = ranks[tied] << 32 | ranks[successors]
        pair_order = np.argsort(rank_pairs)
        tied = tied[pair_order]
        head_idx = head_idx[pair_order]
        is_run_start = run_start_mask(rank_pairs[pair_order])
        ranks[tied] += _run_starts(is_run_start) - _run_starts(
            run_start_mask(ranks[tied])
        )
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        head_idx = head_idx[still_tied]
        step = 2 * step
    order[ranks] = np.arange(len(keys))
    return order


class _RecursionLevel:
    """Sorting state for one recursion level. The text must end with a unique 0 sentinel."""

    def __init__(self, text: np.ndarray, spill_config: SpillConfig, block: int):
        self.padded = np.pad(text, (0, _WIDEST_STEP))
        self.text = self.padded[: len(text)]
        self.spill = spill_config
        self.block = block
        counts = np.zeros(int(text.max()) + 1, np.int64)
        np.add.at(counts, text, 1)
        # Each bucket holds fewer than two blocks of suffixes, or covers a single symbol.
        buckets = (
            np.cumsum(
                run_start_mask(lengths_to_offsets(counts)[:-1] // block)
                | (counts > block)
            )
            - 1
        )
        self.lane_of = buckets.astype(np.min_scalar_type(buckets[-1]))
        self.rising = np.append(text[:-1] < text[1:], True)
        run_starts, run_ends = self._runs(text[:-1] == text[1:])
        run_lengths = run_ends - run_starts
        self.rising[concat_ranges(run_starts, run_lengths)] = self.rising[
            run_ends
        ].repeat(run_lengths)
        self.valleys = (
            np.flatnonzero(self.rising[1:] > self.rising[:-1]).astype(np.int32) + 1
        )

    @staticmethod
    def _runs(mask: np.ndarray) -> np.ndarray:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return boundaries.reshape(-1, 2).T.astype(np.int32, order="C")

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits
    ) -> np.ndarray:
        """Compute LCPs of pairs of distinct suffixes by direct comparison, capped at ``limits``."""
        limits = np.broadcast_to(limits, len(left))
        lcp, width = np.zeros(len(left), np.int64), 1
        active = np.flatnonzero(limits > 0)
        while len(active):
            width = min(6 * width, _WIDEST_STEP, _STEP_CELLS // len(active) + 4)
            windows = sliding_window_view(self.padded, width)
            offsets = lcp[active]
            differs = (
                windows[left[active] + offsets] != windows[right[active] + offsets]
            )
            first_mismatch = differs.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~differs[:, 0]
            lcp[active] += first_mismatch + width * all_equal
            active = active[all_equal & (offsets + width < limits[active])]
        return np.minimum(lcp, limits)

    def enqueue(
        self, queue: SpillQueue, suffixes: np.ndarray, lcp, front=False
    ) -> None:
        """Push suffixes, already grouped by first symbol, to their buckets."""
        tuples = np.column_stack(np.broadcast_arrays(suffixes, lcp))
        buckets = self.lane_of.take(self.text.take(suffixes))
        for start, stop in pairwise(run_bounds(buckets).tolist()):
            queue.push(int(buckets[start]), tuples[start:stop], front)

    def enqueue_reversed(
        self, queue: SpillQueue, suffixes: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Push the next suffixes of a sorted stream in reverse, for a scan in the other direction."""
        if len(suffixes):
            self.enqueue(
                queue, suffixes[::-1], np.append(_UNKNOWN, lcp[:0:-1]), front=True
            )

    def sweep(
        self, seed_queue: SpillQueue, direction: int, limit: int
    ) -> Iterator[SuffixBlock]:
        """Merge seed suffixes with those they induce, in ascending (1) or descending (-1) order."""
        text, buckets = self.text, self.lane_of[self.text]
        is_induced = self.rising if direction < 0 else ~self.rising
        is_chained = is_induced[:-1] & (buckets[:-1] == buckets[1:])
        chain_starts, chain_ends = self._runs(is_chained)
        # Where each suffix induces its predecessor: 0 = nowhere, 1 = other bucket, 2 = same bucket.
        induce_modes = np.append(
            np.uint8(0), is_induced[:-1].view(np.uint8) + is_chained
        )
        del buckets, is_induced, is_chained
        last_suffix = len(text) - 1
        with SpillQueue(self.spill) as queue:
            for bucket in range(int(self.lane_of[-1]) + 1)[::direction]:
                while queue.holds(bucket) or seed_queue.holds(bucket):
                    queued = queue.pop(bucket, 2 * self.block)
                    # Once the bucket is drained, suffixes induced into it join the current block.
                    is_drained = not queue.holds(bucket)
                    seeds = seed_queue.pop(bucket, 2 * self.block if is_drained else 0)
                    tuples = np.vstack([queued, seeds])
                    heads, chain_lengths = tuples[:, 0], np.zeros(len(tuples), np.int64)
                    head_idx = np.flatnonzero(
                        is_drained & (induce_modes.take(heads) == 2)
                    )
                    chain_idx = np.searchsorted(chain_ends, heads[head_idx])
                    chain_lengths[head_idx] = heads[head_idx] - chain_starts[chain_idx]
                    block = self._block(
                        tuples,
                        len(queued),
                        chain_lengths,
                        last_suffix,
                        direction,
                        limit,
                    )
                    last_suffix = block.suffixes[-1]
                    yield block
                    modes = induce_modes.take(block.suffixes)
                    self._induce(
                        queue,
                        block,
                        np.flatnonzero(modes == 1 if is_drained else modes),
                    )

    def _block(
        self,
        tuples: np.ndarray,
        num_queued: int,
        chain_lengths: np.ndarray,
        last_suffix: int,
        direction: int,
        limit: int,
    ) -> SuffixBlock:
        """Sort ``num_queued`` queued tuples, the remaining seed tuples, and their chains."""
        heads, head_lcp = tuples.T
        suffixes = np.concatenate(
            [heads, concat_ranges(heads - chain_lengths, chain_lengths)]
        )
        kind_counts = num_queued, len(heads) - num_queued, len(suffixes) - len(heads)
        kinds = np.repeat([_QUEUED, _GIVEN, _CHAINED], kind_counts)
        keys = self.text.take(suffixes).astype(np.int64) * (4 * direction) + kinds
        order = _chain_order(keys, chain_lengths)
        suffixes, keys = suffixes[order], keys[order]
        prev_suffixes = np.append(last_suffix, suffixes[:-1])
        lcp = np.zeros(len(order), np.int32)
        if limit:
            lcp = np.pad(head_lcp, (0, kind_counts[2]), constant_values=_UNKNOWN)[order]
            lcp[run_start_mask(keys)] = _UNKNOWN
            lcp[self.text.take(prev_suffixes) != direction * (keys >> 2)] = 0
            lcp[suffixes == prev_suffixes] = 0
            unknown = np.flatnonzero(lcp == _UNKNOWN)
            lcp[unknown] = self.common_prefixes(
                prev_suffixes[unknown], suffixes[unknown], limit
            )
        return SuffixBlock(
            suffixes, prev_suffixes, np.minimum(lcp, limit), keys & 3 != _GIVEN
        )

    def _induce(
        self, queue: SpillQueue, block: SuffixBlock, sources: np.ndarray
    ) -> None:
        """Enqueue the text predecessor of each source suffix.

        The LCP of two consecutive induced suffixes with the same first symbol is 1 plus the
        minimum LCP over the range between their sources.
        """
        symbols = self.text.take(block.suffixes[sources] - 1)
        order = _stable_argsort(symbols)
        sources = sources[order]
        lcp = np.full(len(sources), _UNKNOWN if block.common[0] else 1)
        if block.common.any():
            repeats = np.flatnonzero(~run_start_mask(symbols[order]))
            lcp[repeats] = _range_minima(
                block.common, sources[repeats - 1] + 1, sources[repeats] + 1
            )
            lcp[repeats] += 1
        self.enqueue(queue, block.suffixes[sources] - 1, lcp)

    def induce_all(self, lms_queue: SpillQueue, limit: int) -> Iterator[SuffixBlock]:
        """Yield all suffixes except the sentinel in the descending order ``lms_queue`` induces."""
        with SpillQueue(self.spill) as l_type_queue:
            for suffixes, _, lcp, is_induced in self.sweep(lms_queue, 1, limit):
                self.enqueue_reversed(
                    l_type_queue, suffixes[is_induced], lcp[is_induced]
                )
            yield from self.sweep(l_type_queue, -1, limit)

    def reduced_text(self) -> np.ndarray:
        """Return the rank of each LMS substring among the distinct LMS substrings."""
        lms_positions, text = self.valleys, self.text
        lms_lookup = np.zeros(len(text) // 2 + 1, np.int32)
        lms_lookup[lms_positions // 2] = np.arange(len(lms_positions), dtype=np.int32)
        lms_lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
        ranks = np.zeros(len(lms_positions), np.int32)
        num_distinct = 0
        last_idx = len(lms_positions) - 1
        with SpillQueue(self.spill) as unsorted_lms:
            for chunk in np.split(
                lms_positions, range(self.block, len(lms_positions), self.block)
            ):
                self.enqueue(unsorted_lms, chunk[_stable_argsort(text[chunk])], 0)
            for block in self.induce_all(unsorted_lms, limit=0):
                s_type = block.suffixes[block.induced]
                lms_idx = np.append(
                    last_idx, lms_lookup[s_type[~self.rising[s_type - 1]] // 2]
                )
                starts, lengths = lms_positions[lms_idx], lms_lengths[lms_idx]
                limits = lengths[1:] * (lengths[1:] == lengths[:-1])
                differs = (
                    self.common_prefixes(starts[:-1], starts[1:], limits) < lengths[1:]
                )
                ranks[lms_idx[1:]] = num_distinct + np.cumsum(differs)
                num_distinct, last_idx = num_distinct + int(differs.sum()), lms_idx[-1]
        ranks[:-1] = num_distinct + 1 - ranks[:-1]
        return ranks


def sorted_suffixes(
    text: np.ndarray, limit: int, spill_config: SpillConfig, block: int = BLOCK_SUFFIXES
) -> Iterator[SuffixBlock]:
    """Yield the suffixes of ``text`` in descending order, with LCPs capped at ``limit``.

    The text must end with a unique 0 sentinel. The sentinel suffix is omitted, and appears only
    as the ``before`` value of the first suffix.
    """
    if len(text) == 1:
        return
    level = _RecursionLevel(text, spill_config, block)
    lms_positions = level.valleys
    with SpillQueue(spill_config) as sorted_lms:
        # LMS positions are at least two symbols apart, so the recursion only needs half the limit.
        for lms_idx, prev_idx, reduced_lcp, _ in sorted_suffixes(
            level.reduced_text(), limit // 2 + 1, spill_config, block
        ):
            left, right = (
                lms_positions[lms_idx + reduced_lcp],
                lms_positions[prev_idx + reduced_lcp],
            )
            matched_lengths = left - lms_positions[lms_idx]
            lcp = matched_lengths + level.common_prefixes(
                left, right, limit - matched_lengths
            )
            level.enqueue_reversed(sorted_lms, lms_positions[lms_idx], lcp)
        level.enqueue(sorted_lms, lms_positions[-1:], 0, front=True)
        yield from level.induce_all(sorted_lms, limit)
