"""Splitting texts for byte-level BPE, and the distinct pieces of a block of texts.

Byte-level vocabularies first cut a text into contractions, words with the
space before them, numbers, signs and white space, and merge bytes only
inside these pieces.  ``split`` finds the cuts for all texts of a block at
once from a table of character classes; ``distinct`` then numbers the
different pieces, so that merging runs once for each of them.
"""

from __future__ import annotations

import base64
import functools
import json
from dataclasses import dataclass

import numpy as np
import regex
import tiktoken

from rankworks.llm.arrays import Texts, flags, run_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = range(4)


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern sees it."""
    table = np.zeros(0x110000, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            first = ord(run[0][0])
            table[first : first + len(run[0])] = kind
            if first < 0xD800 <= ord(run[0][-1]):
                table[ord(run[0][-1]) + 1 - (len(run[0]) - (0xD800 - first)) : ord(run[0][-1]) + 1] = kind
    return table


def split(texts: Texts) -> np.ndarray:
    """The places where a piece starts, in order; each piece reaches to the next start."""
    codes, n = texts.codes, len(texts.codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = character_classes()[codes]
    first = flags(texts.bounds, n)
    same = np.zeros(n, bool)
    same[1:] = kind[1:] == kind[:-1]
    same &= ~first
    blank = codes == 32
    after_blank = np.zeros(n, bool)
    after_blank[1:] = blank[:-1]
    after_blank &= ~first
    space = kind == SPACE
    # The last white space before other characters stands apart from the white space before it.
    last = np.zeros(n, bool)
    last[:-1] = space[:-1] & ~space[1:] & ~first[1:]
    start = np.where(space, ~same | last, ~same & ~after_blank)
    quotes = np.flatnonzero((codes == 39) & start)
    if len(quotes):
        _contractions(codes, start, quotes, first)
    return np.flatnonzero(start)


def _contractions(codes: np.ndarray, start: np.ndarray, quotes: np.ndarray, first: np.ndarray) -> None:
    """Join 's, 't, 're, 've, 'm, 'll and 'd to their quote and start a piece after them."""
    padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
    opens = np.concatenate([first, np.ones(3, bool)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~opens[quotes + 1]
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~opens[quotes + 1] & ~opens[quotes + 2]
    start[quotes[short | long] + 1] = False
    for at in (quotes[short] + 2, quotes[long] + 3):
        at = at[at < len(codes)]
        # What follows starts a piece, unless it is white space that the rule for spaces has placed.
        start[at] = True


@dataclass
class Pieces:
    """The pieces of a block: ``of[i]`` is the number of piece i in ``distinct``."""

    starts: np.ndarray
    of: np.ndarray
    distinct: list[str]
    hashes: np.ndarray


def pieces(texts: Texts) -> Pieces:
    starts = split(texts)
    ends = np.append(starts[1:], len(texts.codes))
    hashes, at, of = np.unique(run_hashes(texts.codes, starts, ends), return_index=True, return_inverse=True)
    string = texts.string
    return Pieces(starts, of, [string[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], hashes)


def ranks_of_tiktoken(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def ranks_of_json(data: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and the special tokens, of a byte-level BPE ``.json`` file.

    The ids have to follow the order of the merges, as they do wherever the
    vocabulary was written merge by merge; other files are refused.
    """
    model = json.loads(data)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters, vocab = byte_letters(), model["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    return {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}, special


def merger(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoding that merges each string given to it as one piece."""
    return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
