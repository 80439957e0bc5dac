"""Pure-Python reference implementations of Merkle proofs, conversation tries and context trees."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cache


def sha256(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    """Return the Merkle leaf hash of a document's length-prefixed fields."""
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def build_merkle_tree(
    level: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in level], range(len(level))
    while len(level) > 1:
        groups = [level[start : start + arity] for start in range(0, len(level), arity)]
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // arity], pos % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        level, positions = [sha256(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return level[0], proofs


def build_merkle_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` for each ``(doc_id, source, ...)`` row."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    groups = [rows_by_source[source_key] for source_key in sorted(rows_by_source)]
    trees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, upper_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, leaf_of(row), subroot, root, lower + upper)
        for group, (subroot, lower_proofs), upper in zip(groups, trees, upper_proofs)
        for row, lower in zip(group, lower_proofs)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    """Recompute the Merkle root from a leaf digest and its proof."""
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def trie_nodes(conversations: Mapping[int, list[tuple[str, str]]]) -> Iterator[tuple]:
    """Yield one trie node row per distinct conversation prefix. Turns are ``(role, text)``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        yield (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            child_counts[prefix],
            sum(not child_counts[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            sha256(
                ",".join(
                    str(cid) for cid in ids if len(conversations[cid]) == len(prefix)
                )
            ),
        )


def tokens(text: str | None) -> list[bytes]:
    """Lowercase and split a text on ASCII whitespace, appending an empty end-of-text token."""
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


class ContextTreeWeighting:
    """The published context-tree weighting algorithm, which updates its estimates bit by bit."""

    def __init__(self, texts: Iterable[str | None], depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated = defaultdict(float)
        self.children = defaultdict(set)
        for text in texts:
            for nodes, bit in self._decisions(text):
                for node in nodes:
                    self.estimated[node] += self._log_estimate(node, bit)
                    self.counts[node][bit] += 1
                for node, child in zip(nodes, nodes[1:]):
                    self.children[node].add(child)
        self._weighted = cache(self._weigh)

    def bits(self, text: str | None) -> float:
        """Return a text's code length in bits, without updating the trained model between bits."""
        log_probs = [
            self._weighted(nodes[0], nodes, bit) - self._weighted(nodes[0])
            for nodes, bit in self._decisions(text)
        ]
        return -math.fsum(log_probs) / math.log(2)

    def _decisions(self, text: str | None) -> Iterator[tuple[tuple, int]]:
        stream = b"\n" * self.depth + b" ".join(tokens(text)) + b"\n"
        for pos in range(self.depth, len(stream)):
            contexts = [stream[pos - length : pos] for length in range(self.depth + 1)]
            bits = f"{stream[pos]:08b}"
            for bit_idx in range(8):
                yield tuple((context, bits[:bit_idx]) for context in contexts), int(
                    bits[bit_idx]
                )

    def _log_estimate(self, node: tuple, bit: int) -> float:
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def _weigh(self, node: tuple, path: tuple = (), bit: int = 0) -> float:
        """Return a node's log weighted probability, as if ``bit`` were also seen along ``path``."""
        log_node = self.estimated[node] + (self._log_estimate(node, bit) if path else 0)
        if len(node[0]) == self.depth:
            return log_node
        log_children = sum(map(self._weighted, self.children[node] - set(path)))
        log_children += self._weighted(path[1], path[1:], bit) if path else 0
        return max(log_node, log_children) + math.log(
            (1 + math.exp(-abs(log_node - log_children))) / 2
        )
