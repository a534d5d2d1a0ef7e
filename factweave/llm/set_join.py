"""Exact Jaccard similarity join for one tile, with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join",
2017. Each set is represented by its ``size`` and its potentially shared tokens, rarest first. The
remaining tokens are unique to the set and are treated as sorting before the shared ones.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from factweave.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums

LINKS_SCHEMA = "id bigint, label bigint, n_links bigint"


@dataclass(frozen=True)
class Threshold:
    """Minimum Jaccard similarity, stored as a fraction to keep all derived bounds exact."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"a similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(fraction.numerator, fraction.denominator)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set, which is also the minimum overlap."""
        return -(-size * self.above // self.below)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.below // self.above

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(-(size + other_size) * self.above // (self.above + self.below))


class TileSets:
    """The sets in a tile, with tokens dictionary-encoded as zero-based ids."""

    def __init__(
        self, sizes: np.ndarray, shared: pa.ListArray, threshold: Threshold
    ) -> None:
        unique_tokens, self.tokens = np.unique(
            shared.flatten().to_numpy(), return_inverse=True
        )
        self.n_tokens = len(unique_tokens)
        self.sizes = sizes
        self.lengths = shared.value_lengths().to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        # Prefix filter: the first common token of two similar sets falls within both prefixes.
        self.prefix_lengths = self.lengths - threshold.smallest_partner(sizes) + 1

    def tokens_of(self, idx: int) -> np.ndarray:
        return self.tokens[self.starts[idx] : self.starts[idx] + self.lengths[idx]]

    def similar_first(self, indices: np.ndarray) -> np.ndarray:
        """Sort set ``indices`` by minimum token hash, so similar sets tend to be adjacent."""
        return indices[
            np.argsort(np.minimum.reduceat(self.tokens, self.starts)[indices])
        ]


class BlockIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position.

    All sets in a block require the same overlap with a probe. Once an entry's position is too
    late to reach that overlap, the rest of the block is skipped.
    """

    def __init__(
        self, sets: TileSets, indexed: np.ndarray, threshold: Threshold
    ) -> None:
        self._sets, self._threshold = sets, threshold
        self._span = threshold.largest_partner(sets.sizes.max()) + 1
        token_idx = concat_ranges(sets.starts[indexed], sets.prefix_lengths[indexed])
        set_ids = np.repeat(indexed, sets.prefix_lengths[indexed])
        positions = token_idx + (sets.sizes - sets.lengths - sets.starts)[set_ids]
        keys = sets.tokens[token_idx] * self._span + sets.sizes[set_ids]
        self._blocks, blocks, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self._block_starts = sizes_to_offsets(counts)
        entries = blocks * self._span + positions
        order = np.argsort(entries)
        self._entries = entries[order]
        self._owners = set_ids[order]

    def candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate sets and the position of the first probe token that matches each."""
        sets = self._sets
        threshold = self._threshold
        size = self._sets.sizes[probe]
        base_keys = sets.tokens_of(probe)[: sets.prefix_lengths[probe]] * self._span
        lo = np.searchsorted(self._blocks, base_keys + threshold.smallest_partner(size))
        hi = np.searchsorted(
            self._blocks, base_keys + threshold.largest_partner(size), "right"
        )
        blocks = concat_ranges(lo, hi - lo)
        positions = np.repeat(np.arange(len(base_keys)), hi - lo)

        candidate_sizes = self._blocks[blocks] % self._span
        min_overlap = threshold.overlap(size, candidate_sizes)
        stops = np.searchsorted(
            self._entries, blocks * self._span + candidate_sizes - min_overlap, "right"
        )
        starts = self._block_starts[blocks]
        n_read = np.where(
            sets.lengths[probe] - positions >= min_overlap, stops - starts, 0
        )

        first_pos = np.full(len(sets.sizes), len(base_keys))
        np.minimum.at(
            first_pos,
            self._owners[concat_ranges(starts, n_read)],
            np.repeat(positions, n_read),
        )
        candidate_ids = np.flatnonzero(first_pos < len(base_keys))
        return candidate_ids, first_pos[candidate_ids]


class OverlapCounter:
    """Computes exact overlaps between successive probes and the indexed sets.

    Overlaps cached for the previous probe can be updated incrementally by adding and subtracting
    the posting lists of the tokens that differ between the two probes. This is done whenever
    reading those lists is cheaper than rescanning the candidate sets.
    """

    def __init__(self, sets: TileSets, indexed: np.ndarray) -> None:
        self._sets = sets
        tokens = sets.tokens[concat_ranges(sets.starts[indexed], sets.lengths[indexed])]
        self._holders = np.repeat(indexed, sets.lengths[indexed])[np.argsort(tokens)]
        self._list_sizes = np.bincount(tokens, minlength=sets.n_tokens)
        self._list_starts = sizes_to_offsets(self._list_sizes)
        self._probe_tokens = tokens[:0]
        self._in_probe = np.zeros(sets.n_tokens, bool)
        self._overlaps = np.zeros(len(sets.sizes), np.int64)
        self._is_known = np.zeros(len(sets.sizes), bool)
        self.n_derived = 0

    def of(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sets = self._sets
        added, removed = self._move_to(sets.tokens_of(probe))
        cached = candidates[self._is_known[candidates]]
        update_cost = self._list_sizes[added].sum() + self._list_sizes[removed].sum()
        if update_cost < sets.lengths[cached].sum():
            self._overlaps += self._count_holders(added) - self._count_holders(removed)
            self.n_derived += len(cached)
        else:
            self._is_known[:] = False
        uncached = candidates[~self._is_known[candidates]]
        in_probe = self._in_probe[
            sets.tokens[concat_ranges(sets.starts[uncached], sets.lengths[uncached])]
        ]
        self._overlaps[uncached] = segment_sums(
            in_probe, sizes_to_offsets(sets.lengths[uncached])
        )
        self._is_known[uncached] = True
        return self._overlaps[candidates]

    def _move_to(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Set the current probe to ``tokens`` and return the added and removed tokens."""
        previous, self._probe_tokens = self._probe_tokens, tokens
        added = tokens[~self._in_probe[tokens]]
        self._in_probe[previous] = False
        self._in_probe[tokens] = True
        return added, previous[~self._in_probe[previous]]

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        postings = self._holders[
            concat_ranges(self._list_starts[tokens], self._list_sizes[tokens])
        ]
        return np.bincount(postings, minlength=len(self._overlaps))


def join_tile(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Join the sets flagged ``probes`` to those flagged ``indexed`` and aggregate links per set.

    A pair can appear in several tiles. To avoid double counting, a link counts only in the tile
    where the pair's first common token is at one of the probe's ``places``. Pairs in the same
    ``family`` are skipped because their links are already known. For each linked set, ``label``
    identifies its connected component in this tile and ``n_links`` sums its neighbors' ``copies``.
    """
    ids, copies, sizes = (tile[name].to_numpy() for name in ("id", "copies", "size"))
    is_probe, is_indexed, family_ids = (
        tile[name].to_numpy() for name in ("probes", "indexed", "family")
    )
    sets = TileSets(sizes, tile["shared"].combine_chunks(), threshold)
    index = BlockIndex(sets, np.flatnonzero(is_indexed), threshold)
    overlaps = OverlapCounter(sets, np.flatnonzero(is_indexed))
    labels = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for probe in sets.similar_first(np.flatnonzero(is_probe)):
        candidates, first_positions = index.candidates(probe)
        in_tile = np.zeros(sets.prefix_lengths[probe], bool)
        in_tile[tile["places"][probe].values.to_numpy()] = True
        is_eligible = (family_ids[candidates] != family_ids[probe]) & (
            (candidates < probe) | ~is_indexed[probe]
        )
        candidates = candidates[in_tile[first_positions] & is_eligible]
        min_overlap = threshold.overlap(sizes[probe], sizes[candidates])
        if len(candidates) and len(
            matches := candidates[overlaps.of(probe, candidates) >= min_overlap]
        ):
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            merged_labels = np.unique(np.append(labels[matches], labels[probe]))
            labels[np.isin(labels, merged_labels)] = merged_labels[0]
    return pa.table({"id": ids, "label": labels, "n_links": n_links}).filter(
        n_links > 0
    )
