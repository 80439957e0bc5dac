"""A prefix tree of ordered sets for batched set similarity search.

Each set is a path of ascending tokens. A token represents one or more elements; elements unique to
one set are only counted. Sets with a common prefix share an edge, so their overlap with a probe set
along that edge is computed once. A subtree is pruned for a probe as soon as the remainder of the
probe, or of the longest path below, is too small to reach the similarity threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from corater.llm.ragged import Ragged

# Edge lengths double from this value, so that probes can be pruned early on long paths.
MIN_EDGE_LENGTH = 8


@dataclass(frozen=True)
class OrderedSets:
    """Tokenized sets and their ``sizes``; ``rests`` holds the suffix size at each token."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: Ragged
    rests: Ragged

    @classmethod
    def from_table(cls, table: pa.Table) -> "OrderedSets":
        """Build the sets from the columns ``node``, ``size``, ``tokens`` and ``rests``."""
        arrays = (Ragged.from_lists(table[name]) for name in ("tokens", "rests"))
        return cls(np.asarray(table["node"]), np.asarray(table["size"]), *arrays)


class SetTrie:
    """A trie of the ``stored`` sets, sorted lexicographically so each subtree is an index range."""

    def __init__(self, stored: OrderedSets):
        self._alphabet, codes = np.unique(stored.tokens.values, return_inverse=True)
        paths = stored.tokens.holding(codes)
        self._members = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._paths = [paths[member] for member in self._members]
        self._rests = [np.append(stored.rests[member], 0) for member in self._members]
        self._sizes = stored.sizes[self._members]

    def matches(
        self,
        probes: OrderedSets,
        percent: int,
        predicate: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(set index, probe indices, overlaps)`` for Jaccard of at least ``percent``.

        ``predicate`` takes a stored set's index and probe indices, and returns a mask of the
        probes that still need to be compared with that set.
        """
        probe_tokens = _ProbeTokens(probes, self._alphabet)
        all_probes = np.arange(len(probes.ids))
        stack = [
            (
                range(len(self._paths)),
                0,
                all_probes,
                np.zeros(len(all_probes), np.int64),
            )
        ]
        while stack:
            subtree, depth, active, overlap = stack.pop()
            if len(subtree) == 1:
                mask = predicate(self._members[subtree.start], active)
                active, overlap = active[mask], overlap[mask]
            end = self._end_of_edge(subtree, depth)
            path = self._paths[subtree.start]
            suffixes = self._rests[subtree.start]
            delta, probe_left = probe_tokens.advance(
                active, path[:end], suffixes[depth : end + 1]
            )
            overlap = overlap + delta

            stored_left = np.array([self._rests[i][end] for i in subtree])
            min_prefix_size = (
                self._sizes[subtree.start : subtree.stop] - stored_left
            ).min()
            max_overlap = overlap + np.minimum(probe_left, stored_left.max())
            min_union = probes.sizes[active] + min_prefix_size - overlap
            is_candidate = 100 * max_overlap >= percent * min_union
            if not is_candidate.any():
                continue
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(subtree) == 1 and end == len(path):
                yield self._members[subtree.start], active, overlap
            else:
                stack += [
                    (child, end, active, overlap)
                    for child in self._children(subtree, end)
                ]

    def _end_of_edge(self, subtree: range, depth: int) -> int:
        first = self._paths[subtree[0]]
        last = self._paths[subtree[-1]]
        end = min(len(first), len(last), max(2 * depth, MIN_EDGE_LENGTH))
        mismatches = np.flatnonzero(first[depth:end] != last[depth:end])
        return depth + mismatches[0] if len(mismatches) else end

    def _children(self, subtree: range, depth: int) -> Iterator[range]:
        def get_next_token(index: int) -> int:
            path = self._paths[index]
            return path[depth] if depth < len(path) else -1 - index

        for _, (first, *others) in groupby(subtree, get_next_token):
            yield range(first, first + 1 + len(others))


class _ProbeTokens:
    """The probe tokens that also occur in the trie, indexed for edge-by-edge traversal."""

    def __init__(self, probes: OrderedSets, alphabet: np.ndarray):
        codes = np.searchsorted(alphabet[:-1], probes.tokens.values)
        is_known = alphabet[codes] == probes.tokens.values
        weights = (probes.rests.values - probes.rests.shifted().values)[is_known]
        self._codes = probes.tokens.holding(codes).keep(is_known)
        self._keys = self._codes.owners() * len(alphabet) + self._codes.values
        self._weight_before = np.concatenate([[0], np.cumsum(weights)])
        self._on_edge = np.zeros(len(alphabet), np.int64)

    def advance(
        self, active: np.ndarray, path: np.ndarray, suffix_sizes: np.ndarray
    ) -> tuple[np.ndarray | int, np.ndarray]:
        """Return each probe's overlap on the last edge of ``path`` and its element count after it.

        ``suffix_sizes`` holds the stored set's remaining element count at each token of the edge
        and after the edge.
        """
        base_keys = active * len(self._on_edge)
        stops = np.searchsorted(
            self._keys, base_keys + (path[-1] + 1 if len(path) else 0)
        )
        left = (
            self._weight_before[self._codes.offsets[active + 1]]
            - self._weight_before[stops]
        )
        if len(suffix_sizes) == 1:
            return 0, left
        edge = path[1 - len(suffix_sizes) :]
        indices = Ragged.ranges(np.searchsorted(self._keys, base_keys + edge[0]), stops)
        self._on_edge[edge] = -np.diff(suffix_sizes)
        overlap = indices.holding(
            self._on_edge[self._codes.values[indices.values]]
        ).sums()
        self._on_edge[edge] = 0
        return overlap, left


def all_links(visiting: pa.Table, stored: pa.Table, percent: int) -> pa.Table:
    """Return every similar pair of a probe set and a stored set with a lower ``position``."""
    pairs = [np.zeros((4, 0), np.int64)]
    if len(visiting) and len(stored):
        probes = OrderedSets.from_table(visiting)
        sets = OrderedSets.from_table(stored)
        probe_pos = np.asarray(visiting["position"])
        stored_pos = np.asarray(stored["position"])
        matches = SetTrie(sets).matches(
            probes, percent, lambda i, js: probe_pos[js] > stored_pos[i]
        )
        for member, matched, overlap in matches:
            union = probes.sizes[matched] + sets.sizes[member] - overlap
            columns = sets.ids[member], probes.ids[matched], overlap, union
            pairs.append(np.stack(np.broadcast_arrays(*columns)))
    return pa.table(list(np.hstack(pairs)), ["node_a", "node_b", "n_common", "n_union"])


def spanning_links(visiting: pa.Table, stored: pa.Table, percent: int) -> pa.Table:
    """Return edges ``id_a`` < ``id_b`` with the same connected components as all similar pairs.

    Sets that are already connected are not compared, so large near-duplicate clusters are cheap.
    """
    ids, inverse = np.unique(
        np.append(visiting["node"], stored["node"]), return_inverse=True
    )
    roots = ids.astype(np.int64)
    if len(visiting) and len(stored):
        probe_nodes, stored_nodes = np.split(inverse, [len(visiting)])

        def is_disconnected(member: int, active: np.ndarray) -> np.ndarray:
            return roots[probe_nodes[active]] != roots[stored_nodes[member]]

        trie = SetTrie(OrderedSets.from_table(stored))
        for member, matched, _ in trie.matches(
            OrderedSets.from_table(visiting), percent, is_disconnected
        ):
            roots_to_merge = roots[
                np.append(probe_nodes[matched], stored_nodes[member])
            ]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"id_a": roots[roots != ids], "id_b": ids[roots != ids].astype(np.int64)}
    )
