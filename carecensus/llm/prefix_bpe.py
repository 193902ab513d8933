"""Byte-level BPE by dynamic programming over prefixes.

Every contiguous run of tokens in a BPE encoding is the encoding of its own bytes, and a sequence is
a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023). So among
the tokens ending at a given byte, exactly one can follow the last token of the preceding prefix. A
prefix table stores that token for every byte, and backtracking through it yields the encoding. Each
entry depends only on the bytes up to it, so the table can be reused after an append, and most of it
after an edit.
"""

from base64 import b64decode
from collections.abc import Iterable, Sequence
from functools import cache, lru_cache
from itertools import accumulate, pairwise

import regex
import tiktoken

# The GPT-2 pre-tokenization pattern. Each match, called a piece, is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_find_pieces = regex.compile(SPLIT_PATTERN).findall

# Maps each character class in the pattern to an ASCII member that appears in no contraction.
_CLASS_MEMBERS = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\t", r"[^\s\p{L}\p{N}]": "#"}

# Sentinel for the empty prefix before a piece's first token.
_START = -1

_MAX_CACHED_STEPS = 1 << 18


class _BoundedCache(dict):
    """Memoization cache for a single-argument function, cleared when it reaches its size limit."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHED_STEPS:
            self.clear()
        self[key] = value = self._function(key)
        return value


class PrefixBpe:
    """Byte-level BPE tokenizer whose token ids are their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = ranks
        # Reserve an extra trailing slot so that indexing with _START returns empty bytes.
        self.tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._sizes = [len(token) for token in self.tokens]
        # An automaton whose state is the longest suffix of the input that is a prefix of a token.
        self._stems = sorted(
            {token[:size] for token in ranks for size in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._stems)}
        self._next_state = _BoundedCache(self._step)
        self._endings = _BoundedCache(self._tokens_ending)
        self._may_follow = _BoundedCache(self._is_encoding)

    def extend(self, piece: bytes, cached_entries: Sequence[int] = ()) -> list[int]:
        """Build the prefix table for one piece, reusing cached entries for its leading bytes."""
        next_state = self._next_state
        suffix_tokens = self._endings
        is_valid_pair = self._may_follow
        sizes = self._sizes
        table = [_START, *cached_entries]
        state = 0
        for byte in piece[: len(cached_entries)]:
            state = next_state[state << 8 | byte]
        for byte in piece[len(cached_entries) :]:
            state = next_state[state << 8 | byte]
            for token in suffix_tokens[state]:
                if is_valid_pair[table[-sizes[token]] << 32 | token]:
                    table.append(token)
                    break
        return table[1:]

    def encode(self, text: str, table: Sequence[int] | None = None) -> list[int]:
        """Encode a text as token ids, using its prefix table if provided."""
        ids, stop = [], 0
        for piece in _pretokenize(text):
            start, stop = stop, stop + len(piece)
            if piece in self.ranks:
                ids.append(self.ranks[piece])
                continue
            entries = self.extend(piece) if table is None else table[start:stop]
            reversed_ids, remaining = [], len(piece)
            while remaining:
                reversed_ids.append(entries[remaining - 1])
                remaining -= self._sizes[entries[remaining - 1]]
            ids += reversed(reversed_ids)
        return ids

    def table(self, text: str) -> list[int]:
        """Return the concatenated prefix tables of a text's pieces, with one token per byte."""
        return [token for piece in _pretokenize(text) for token in self.extend(piece)]

    def edit(
        self, text: str, table: Sequence[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int]]:
        """Replace the characters ``[start, end)``; return the new text and its prefix table.

        Entries are recomputed only from the edit to the next unchanged piece boundary.
        """
        edited = text[:start] + replacement + text[end:]
        old_stops = dict(pairwise(accumulate(map(len, _pretokenize(text)), initial=0)))
        edit_start = len(text[:start].encode())
        edit_end = edit_start + len(replacement.encode())
        shift = len(edited.encode()) - len(table)
        new_table = []
        for piece in _pretokenize(edited):
            pos = len(new_table)
            old_pos = pos - shift if pos >= edit_end else pos
            n_unchanged = (
                len(piece)
                if pos >= edit_end
                else max(min(len(piece), edit_start - pos), 0)
            )
            new_table += self.extend(
                piece,
                table[
                    old_pos : min(
                        old_pos + n_unchanged, old_stops.get(old_pos, old_pos)
                    )
                ],
            )
        return edited, new_table

    def _step(self, state_and_byte: int) -> int:
        state, byte = divmod(state_and_byte, 256)
        suffix = self._stems[state] + bytes([byte])
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]

    def _tokens_ending(self, state: int) -> tuple[int, ...]:
        """Return the tokens that are suffixes of a state's bytes, longest first."""
        prefix = self._stems[state]
        suffixes = (prefix[start:] for start in range(len(prefix)))
        return tuple(self.ranks[suffix] for suffix in suffixes if suffix in self.ranks)

    def _is_encoding(self, pair: int) -> bool:
        """Check whether merging a token pair's bytes, lowest rank first, reproduces the pair."""
        expected = [
            self.tokens[token] for token in divmod(pair, 1 << 32) if token != _START
        ]
        get_rank = self.ranks.get
        missing_rank = len(self.tokens)
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, missing_rank) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == missing_rank:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == expected


@lru_cache(maxsize=1)
def load_ranks(definition: bytes) -> PrefixBpe:
    """Build a tokenizer from rank file contents, with one Base64 token and its rank per line."""
    lines = (line.split() for line in definition.splitlines() if line.strip())
    return PrefixBpe({b64decode(token): int(rank) for token, rank in lines})


@cache
def _class_matcher(character_class: str) -> tiktoken.Encoding:
    """Build an encoding that only emits ids for characters in the given class."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        "", pat_str=character_class, mergeable_ranks=ranks, special_tokens={}
    )


def _ascii_proxy(code_point: int) -> str:
    """Return an ASCII character that splits the same way under tiktoken's Unicode version."""
    if (character := chr(code_point)).isascii():
        return character
    return next(
        member
        for character_class, member in _CLASS_MEMBERS.items()
        if _class_matcher(character_class).encode_ordinary(character)
    )


_ascii_proxies = _BoundedCache(_ascii_proxy)


def _pretokenize(text: str) -> Iterable[bytes]:
    if text.isascii():
        return map(str.encode, _find_pieces(text))
    # Split on ASCII proxies, since regex and tiktoken may disagree on which characters are letters.
    bounds = accumulate(
        map(len, _find_pieces(text.translate(_ascii_proxies))), initial=0
    )
    return (text[start:stop].encode() for start, stop in pairwise(bounds))
