"""Byte-level BPE vocabulary and rank-based word encoding."""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Pre-tokenisation pattern used by the common 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0, the version tiktoken uses for its character classes.
NEWER_LETTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
NEWER_DIGITS = "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"

_NEWER_CHARS_PATTERN = f"[{NEWER_LETTERS}{NEWER_DIGITS}]"
_NONCHARACTER = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE vocabulary in which a token's rank is also its id. ``pattern`` must have no capturing groups.

    Letter and digit classes follow Unicode 16.0 to match tiktoken; newer characters are treated as unassigned.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenise each text into a list of words."""
        word_regex = regex.compile(self.pattern)
        for text, has_newer in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_CHARS_PATTERN).to_pylist(),
        ):
            if has_newer:
                yield [
                    text[slice(*match.span())]
                    for match in word_regex.finditer(
                        regex.sub(_NEWER_CHARS_PATTERN, _NONCHARACTER, text)
                    )
                ]
            else:
                yield word_regex.findall(text)

    def token_bytes(self) -> pa.Array:
        """Return an array of token bytes indexed by token id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode ``word`` as token ids by merging adjacent pairs, lowest rank first, with ties broken left to right.

        Candidate merges are kept in a heap so that long words stay fast.
        """
        get_rank, size = self.ranks.get, len(word)
        if (rank := get_rank(word)) is not None:
            return [rank]
        # ends[i] is the end of the token starting at i (0 if none); starts[i] is the start of the token ending at i.
        ends = [*range(1, size + 1), 0]
        starts = list(range(-1, size))
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, end = heapq.heappop(merges)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(word[starts[start] : end])) is not None:
                heapq.heappush(merges, (rank, starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]
