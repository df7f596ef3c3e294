"""The partition filter for exact set-similarity joins (Deng, Li, Wen and Feng, 2015).

Tokens are hashed into segments, with more segments for larger sets. Each set allocates 0, 1 or 2
probes per segment. One probe matches sets with an identical subset in that segment. Two probes also
match subsets that differ by one token, using one-deletion signatures. A set that no probe matches
differs in at least as many tokens as there were probes. A probe budget of the maximum allowed
difference plus one therefore gives no false negatives, and the probes can be allocated to the
shortest inverted lists.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from payatlas.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_sums,
)
from payatlas.llm.shingles import ShingleSets


class Signatures(NamedTuple):
    """Hashes of token subsets, each with its set index, size band, segment and token count."""

    hashes: np.ndarray
    owners: np.ndarray
    bands: np.ndarray
    segments: np.ndarray
    n_tokens: np.ndarray


@dataclass(frozen=True)
class PigeonholePartitioning:
    """Size bands and segments for one Jaccard threshold.

    A set's primary band is the bit length of its size. It is also assigned to every lower band that
    could contain a match, so two similar sets always share the primary band of the smaller one.
    """

    threshold: Fraction

    def points(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the probe budget: the maximum token difference from a matching set, plus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator + 1

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest band and the primary band of each set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return np.frexp(-(-sizes * numerator // denominator))[1], np.frexp(sizes)[1]

    def most_points(self, bands: np.ndarray | int) -> np.ndarray | int:
        """Return the probe budget for the largest set size in each band.

        This budget is also enough for a larger set to find its matches in that band.
        """
        return self.points((np.int64(1) << bands) - 1)

    def n_segments(self, bands: np.ndarray | int) -> np.ndarray | int:
        """Return a segment count that fits the band's budget at one probe each, with headroom."""
        return self.most_points(bands) * 9 // 8 + 2

    def signatures(self, sets: ShingleSets, deletions: bool = False) -> Signatures:
        """Return a signature per set, band and segment, or with ``deletions`` its one-deletion variants."""
        lowest_bands, primary_bands = self.bands(sets.sizes)
        n_bands = np.where(sets.sizes > 0, primary_bands - lowest_bands + 1, 0)
        set_ids = counts_to_run_ids(n_bands)
        bands = concat_ranges(lowest_bands, n_bands)
        sizes = sets.sizes[set_ids]
        n_segments = self.n_segments(bands)

        # Segments are hash ranges, so each one is a contiguous run of the sorted tokens.
        tokens = sets.hashes[
            concat_ranges(counts_to_offsets(sets.sizes)[set_ids], sizes)
        ]
        buckets = (tokens >> np.uint64(33)).view(np.int64) * n_segments.repeat(
            sizes
        ) >> 31
        buckets += counts_to_offsets(n_segments)[:-1].repeat(sizes)
        n_tokens = np.bincount(buckets, minlength=n_segments.sum())
        set_ids = set_ids.repeat(n_segments)
        bands = bands.repeat(n_segments)
        segments = concat_ranges(0, n_segments)
        hashes = run_sums(tokens, n_tokens) + mix64(bands << 32 | segments)
        if not deletions:
            return Signatures(hashes.view(np.int64), set_ids, bands, segments, n_tokens)
        deletion_hashes = (hashes[buckets] - tokens).view(np.int64)
        return Signatures(
            deletion_hashes,
            set_ids[buckets],
            bands[buckets],
            segments[buckets],
            n_tokens[buckets] - 1,
        )


def allocate_probes(
    first_costs: np.ndarray, second_costs: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate ``budget`` probes to the cheapest inverted lists, returning 0, 1 or 2 per segment.

    A segment's second probe requires its first. If the second is cheaper, both are assigned their
    mean cost, which makes the greedy allocation optimal except possibly for the last probe.
    """
    mean_costs = (first_costs + second_costs) / 2
    adjusted_costs = np.stack(
        [np.minimum(first_costs, mean_costs), np.maximum(second_costs, mean_costs)],
        axis=1,
    )
    cheapest = np.argsort(adjusted_costs.ravel(), kind="stable")[:budget]
    return np.bincount(cheapest // 2, minlength=len(mean_costs))
