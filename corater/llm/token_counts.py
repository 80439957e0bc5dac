"""Count byte-level BPE tokens using vectorized merges.

Each task splits a batch of texts into pre-tokens and deduplicates them into one ragged array of
symbols. In each step, every pre-token merges all occurrences of its lowest-ranked pair at once.
A pre-token with no mergeable pair is removed from the array; its remaining symbols are its tokens.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from corater.llm.columns import apply_kernel_with_setup, sanitize_utf8
from corater.llm.ragged import CharacterLookupTable, Ragged

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that map to themselves in a vocabulary file; the others map to code points from 256 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LETTER, _NUMBER, _OTHER, _WHITE = range(4)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge ``pairs`` in rank order, and the ``special`` token strings.

    Symbols below 256 are bytes, and the merge of rank ``r`` produces symbol ``256 + r``.
    """

    pairs: np.ndarray
    special: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str) -> "MergeTable":
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        symbols = {chr(byte): byte for byte in PRINTABLE_BYTES}
        symbols |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        pairs = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Merging all occurrences at once is exact only if no merge enables a lower-ranked one.
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(f"{path} lists the merge {merge!r} out of order")
            pairs.append(symbols[left] << 32 | symbols[right])
            symbols[left + right] = len(symbols)
        special_tokens = tuple(token["content"] for token in config["added_tokens"])
        return cls(np.array(pairs, np.int64), special_tokens)


def with_token_counts(documents: DataFrame, merges: MergeTable) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and a special token inside a text counts as one. Rows
    are counted independently, so no shuffle is needed.
    """
    counts = apply_kernel_with_setup(
        sanitize_utf8(), lambda: TokenCounter(merges), "bigint"
    )
    return documents.withColumn("n_tokens", counts)


class TokenCounter:
    """Counts the tokens in each text of a batch."""

    def __init__(self, merges: MergeTable):
        self._ranks = pd.Index(merges.pairs)
        self._special = sorted(merges.special, key=len, reverse=True)
        self._kinds = CharacterLookupTable(_classify_character)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._special:
            return pa.array(self._count_plain(texts))
        pattern = "|".join(rf"\Q{token}\E" for token in self._special)
        segments = pc.split_pattern_regex(texts.fill_null(""), pattern)
        n_segments = np.asarray(segments.value_lengths())
        counts = Ragged.of_lengths(
            self._count_plain(segments.flatten()), n_segments
        ).sums()
        return pa.array(counts + n_segments - 1)

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        raw = Ragged.utf8(texts)
        char_offsets = np.flatnonzero(raw.values & 0xC0 != 0x80)
        starts = char_offsets[self._opens_pre_token(Ragged.code_points(texts))]
        pre_tokens, codes = Ragged(
            raw.values, np.append(starts, len(raw.values))
        ).distinct()
        counts = self._surviving_symbols(pre_tokens)[codes]
        return Ragged(counts, np.searchsorted(starts, raw.offsets)).sums()

    def _opens_pre_token(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the characters that start a pre-token.

        A pre-token is a contraction, whitespace, or a run of one character class with an optional
        leading space.
        """
        classes = self._kinds(texts.values)
        is_space = classes == _WHITE
        is_start = (classes != np.roll(classes, 1)) & (
            np.roll(texts.values, 1) != ord(" ")
        )
        is_start |= texts.opens() | (
            is_space & ~texts.holding(is_space).shifted(True).values
        )

        apostrophes = np.flatnonzero(is_start & (texts.values == ord("'")))
        text_ends = texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        is_start = np.append(is_start, True)
        for suffix in CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < text_ends]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[texts.values[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start[:-1]

    def _surviving_symbols(self, pre_tokens: Ragged) -> np.ndarray:
        no_merge_rank = len(self._ranks)
        counts = pre_tokens.lengths
        active = np.arange(len(pre_tokens))
        symbols = pre_tokens.holding(pre_tokens.values.astype(np.int32))
        ranks = self._rank(symbols.values, symbols.shifted(-1).values)
        while len(active):
            lengths = counts[active] = symbols.lengths
            min_ranks = np.minimum.reduceat(ranks, symbols.offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks < no_merge_rank
            merged = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols.values[merged] = 256 + ranks[merged]
            # Only the pairs on either side of a new symbol need to be ranked again.
            ranks[merged] = ranks[merged - 1] = -1
            keep_mask[merged + 1] = False

            still_active = min_ranks < no_merge_rank
            compacted = symbols.keep(keep_mask)
            symbols = Ragged.of_lengths(
                compacted.values, compacted.lengths[still_active]
            )
            active = active[still_active]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank(
                symbols.values[stale], symbols.shifted(-1).values[stale]
            )
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        return np.where(ranks < 0, np.int32(len(self._ranks)), ranks)


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting on the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) & 1 == 0]


def _classify_character(character: str) -> int:
    """Classify a character using the pre-tokenizer, whose Unicode version may not be Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *[
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    return (model["type"], pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)
