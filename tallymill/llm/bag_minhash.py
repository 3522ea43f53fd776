"""BagMinHash signatures and exact weighted Jaccard similarity for bags of word shingles.

The similarity of two bags is the sum of the per-shingle minimum counts divided by the sum of the
maximum counts. Signatures follow Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets"
(KDD 2018): the probability that two signatures match in a component equals that similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    concat_ranges,
    runs,
    mix64,
    stable_argsort,
    tally,
)
from tallymill.llm.words import Words, window_hashes

_MAX_MATRIX_CELLS = 1 << 22


class Bags(NamedTuple):
    """Shingle multisets for a batch of texts.

    Text `owners[i]` contains `shingles[i]` `counts[i]` times. Text `t` has `sizes[t]` shingles in
    total.
    """

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "Bags":
        """Build bags of `width`-word shingles. A shorter text with any words yields one shingle."""
        words = Words.of(texts)
        padded_hashes, text_starts = words.padded(words.hashes(), width - 1)
        sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        shingles = window_hashes(padded_hashes, width)[
            concat_ranges(text_starts, sizes)
        ]
        bag_ids = np.repeat(np.arange(len(sizes)), sizes)
        first_indices, counts = tally(combine(shingles, bag_ids))
        return cls(bag_ids[first_indices], shingles[first_indices], counts, sizes)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes of each bag's full contents."""
        entry_hashes = combine(self.shingles, self.counts)
        sums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(sums[0], self.owners, entry_hashes)
        np.add.at(sums[1], self.owners, mix64(entry_hashes))
        return sums.T


def compute_signatures(bags: Bags, n_components: int) -> np.ndarray:
    """Return each bag's earliest Poisson point per signature component; infinity for empty bags.

    Each integer weight of each shingle has a Poisson process of rate 1. Rather than being simulated
    separately, weights 1, 2, 3-4, 5-8 and so on form levels that each share one process with their
    summed rate. Each point is assigned to a weight in its level and accepted if the shingle's count
    is at least that weight. A process pauses once it passes its bag's time limit, which is extended
    only while a component is still empty.
    """
    n_levels = np.frexp(bags.counts - 1)[1] + 1
    entry_indices = np.repeat(np.arange(len(n_levels)), n_levels)
    levels = concat_ranges(0, n_levels)
    lower_bounds = (1 << levels) >> 1
    rates = np.maximum(lower_bounds, 1)
    residual_counts = bags.counts[entry_indices] - lower_bounds
    bag_ids = bags.owners[entry_indices]
    rng_states = combine(bags.shingles[entry_indices], levels)
    arrival_times = _hashes_to_exponentials(rng_states) / rates

    signatures = np.full((len(bags.sizes), n_components), np.inf)
    # Expected time for a bag to generate one point per component.
    mean_intervals = n_components / np.maximum(bags.sizes, 1)
    time_limits = mean_intervals * np.log(n_components)
    while (is_incomplete := np.isinf(signatures).any(axis=1) & (bags.sizes > 0)).any():
        time_limits += 1.5 * mean_intervals * is_incomplete
        active = np.flatnonzero(arrival_times <= time_limits[bag_ids])
        while len(active):
            bag_id = bag_ids[active]
            rate = rates[active]
            time = arrival_times[active]
            random_bits = mix64(~rng_states[active]).view(np.int64)
            is_accepted = (random_bits >> 32) & (rate - 1) < residual_counts[active]
            flat_indices = bag_id * n_components + (
                (random_bits & 0xFFFFFFFF) * n_components >> 32
            )
            np.minimum.at(
                signatures.ravel(), flat_indices, np.where(is_accepted, time, np.inf)
            )
            rng_states[active] = rng_state = mix64(rng_states[active] + GOLDEN_GAMMA)
            arrival_times[active] = time = (
                time + _hashes_to_exponentials(rng_state) / rate
            )
            active = active[time <= time_limits[bag_id]]
    return signatures.astype(np.float32)


def _hashes_to_exponentials(hashes: np.ndarray) -> np.ndarray:
    return -np.log(((hashes >> np.uint64(12)) + 0.5) / (1 << 52))


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit key for each LSH band of each signature. Keys differ across bands."""
    bands = signatures.view(np.uint32).reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for component in np.moveaxis(bands, 2, 0):
        keys = combine(keys, component)
    return keys.view(np.int64)


def paired_similarities(left: Bags, right: Bags) -> np.ndarray:
    """Return the similarity of each bag in `left` to the bag at the same index in `right`."""
    keys = np.concatenate(
        [combine(bags.shingles, bags.owners) for bags in (left, right)]
    )
    order = stable_argsort(keys)
    matches = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    left_indices = order[matches]
    right_indices = order[matches + 1] - len(left.owners)
    min_counts = np.minimum(left.counts[left_indices], right.counts[right_indices])
    overlaps = np.bincount(left.owners[left_indices], min_counts, len(left.sizes))
    return overlaps / np.maximum(left.sizes + right.sizes - overlaps, 1)


def similarity_matrix(bags: Bags) -> np.ndarray:
    """Return the pairwise similarity matrix. Intended for up to a few hundred bags.

    Numbering each occurrence of a shingle turns bags into sets, whose intersection sizes can be
    computed as a matrix product.
    """
    elements = combine(
        np.repeat(bags.shingles, bags.counts), concat_ranges(0, bags.counts)
    )
    order = stable_argsort(elements)
    starts, doc_freqs = runs(elements[order])
    starts = starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bag_ids = np.repeat(bags.owners, bags.counts)[
        order[concat_ranges(starts, doc_freqs)]
    ]
    columns = np.repeat(np.arange(len(starts)), doc_freqs)

    n_bags = len(bags.sizes)
    block_width = max(1, min(len(starts), _MAX_MATRIX_CELLS // n_bags))
    overlaps = np.zeros((n_bags, n_bags))
    for start, length in zip(*runs(columns // block_width)):
        incidence = np.zeros((n_bags, block_width), np.float32)
        incidence[
            bag_ids[start : start + length],
            columns[start : start + length] % block_width,
        ] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, bags.sizes)
    return overlaps / np.maximum(bags.sizes[:, None] + bags.sizes - overlaps, 1)
