"""Size-aware filter for the Jaccard similarity join (Deng, Tao and Li, 2018), and the join within a block of sets.

Two sets that meet the threshold share at least two elements in their prefixes, ordered rarest first. A *small* set
emits every two-element subset of its prefix, so one matching signature finds a small candidate, however frequent the
individual elements are. A *large* set would have too many subsets, so it scans the inverted list of each prefix
element and requires two hits. In both cases a candidate needs a total weight of ``SUBSET_SIZE``.

Each posting has a ``reach``: the maximum candidate size at which the pair can still meet the threshold if the posting
holds their second common element. Two postings match only if each set's size is at most the other's ``reach``.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
    unpack_list_array,
)

SUBSET_SIZE = 2


class Postings(NamedTuple):
    """Inverted index entries, ordered by set."""

    owner: np.ndarray
    signature: np.ndarray
    reach: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class SizeAwareFilter:
    """Candidate filter that treats sets of up to ``boundary`` elements as small."""

    threshold: Fraction
    boundary: int

    def entries(
        self, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Postings:
        """Build postings from the sets' sorted shared ``keys`` and their full ``sizes``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        n_shared = np.diff(offsets)
        prefix_lengths = np.clip(
            n_shared + (-sizes * numerator // denominator) + SUBSET_SIZE, 0, n_shared
        )
        owner = np.repeat(np.arange(len(sizes)), prefix_lengths)
        position = concat_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
        element = keys[offsets[owner] + position]
        max_overlap = n_shared[owner] - np.maximum(position - 1, 0)
        max_candidate_size = (
            max_overlap * (denominator + numerator) // numerator - sizes[owner]
        )

        is_small = sizes[owner] <= self.boundary
        # A small set also gets single-element postings wherever it could match a large set.
        singleton_indices = np.flatnonzero(
            ~is_small | (max_candidate_size > self.boundary)
        )
        small_indices = np.flatnonzero(is_small)
        first = concat_ranges(
            small_indices - position[small_indices], position[small_indices]
        )
        second = np.repeat(small_indices, position[small_indices])
        pair_signatures = (
            splitmix64_mix(element[first]).view(np.int64) ^ element[second]
        )

        source_indices = np.concatenate([singleton_indices, second])
        order = np.argsort(source_indices, kind="stable")
        signature = np.concatenate([element[singleton_indices], pair_signatures])[order]
        weight = np.repeat([1, SUBSET_SIZE], [len(singleton_indices), len(second)])[
            order
        ]
        return Postings(
            owner[source_indices[order]],
            signature,
            max_candidate_size[source_indices[order]],
            weight,
        )

    def link_block(
        self, indexed_sets: pa.Table, probe_sets: pa.Table, include_self_join: bool
    ) -> pa.Table:
        """Return a spanning forest of ``(source, target)`` edges between the ``component`` values of similar sets.

        Probe sets are compared with indexed sets, and indexed sets with each other if ``include_self_join``. Pairs
        that are already connected are skipped, so a block of near-duplicates costs about one comparison per set.
        """
        tables = [
            table.select(["component", "size", "shared"])
            for table in (indexed_sets, probe_sets)
        ]
        block = _Block(
            pa.concat_tables(tables, promote_options="default"), self.threshold
        )
        postings = self.entries(block.keys, block.offsets, block.sizes)
        order = np.argsort(
            postings.signature[postings.owner < len(indexed_sets)], kind="stable"
        )
        inverted_index = Postings(*(column[order] for column in postings))
        starts = np.searchsorted(inverted_index.signature, postings.signature)
        ends = np.searchsorted(
            inverted_index.signature, postings.signature, side="right"
        )
        # An indexed set scans each list only up to its own posting, so that each pair is considered once.
        ends[order] = np.arange(len(order)) if include_self_join else starts[order]

        active_postings = np.flatnonzero(ends > starts)
        probes, bounds = run_length_encode(postings.owner[active_postings])
        for probe, probe_postings in zip(
            probes, np.split(active_postings, bounds[1:-1])
        ):
            lengths = ends[probe_postings] - starts[probe_postings]
            hits = concat_ranges(starts[probe_postings], lengths)
            candidates = inverted_index.owner[hits]
            passes_size_filter = block.sizes[candidates] <= np.repeat(
                postings.reach[probe_postings], lengths
            )
            passes_size_filter &= block.sizes[probe] <= inverted_index.reach[hits]
            weights = np.bincount(
                candidates, inverted_index.weight[hits] * passes_size_filter
            )
            block.verify(probe, np.flatnonzero(weights >= SUBSET_SIZE))
        return block.edges()


class _Block:
    """An in-memory block of sets and their known connected components."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        self.keys, self.offsets = unpack_list_array(sets["shared"])
        self.sizes = sets["size"].to_numpy()
        self._threshold = threshold
        self._given = sets["component"].to_numpy()
        self._names, self._component = np.unique(self._given, return_inverse=True)
        distinct_keys, self._elements = np.unique(self.keys, return_inverse=True)
        self._in_probe = np.zeros(len(distinct_keys), bool)

    def verify(self, probe: int, candidates: np.ndarray) -> None:
        """Connect ``probe`` to the candidates that meet the threshold, checking them in batches of increasing size."""
        probe_elements = self._elements[self.offsets[probe] : self.offsets[probe + 1]]
        self._in_probe[probe_elements] = True
        batch_size = 2
        while len(
            candidates := candidates[
                self._component[candidates] != self._component[probe]
            ]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            lengths = self.offsets[batch + 1] - self.offsets[batch]
            in_intersection = self._in_probe[
                self._elements[concat_ranges(self.offsets[batch], lengths)]
            ]
            intersection_sizes = np.add.reduceat(
                in_intersection, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            union_sizes = self.sizes[probe] + self.sizes[batch] - intersection_sizes
            matches = batch[
                intersection_sizes * self._threshold.denominator
                >= union_sizes * self._threshold.numerator
            ]
            if len(matches):
                merged_components = self._component[np.append(matches, probe)]
                self._component[np.isin(self._component, merged_components)] = (
                    merged_components.min()
                )
        self._in_probe[probe_elements] = False

    def edges(self) -> pa.Table:
        roots = self._names[self._component]
        return pa.table(
            {
                "source": self._given[self._given != roots],
                "target": roots[self._given != roots],
            }
        )
