"""Tokens of texts by a byte-level vocabulary, merging only words that are not tokens themselves.

Most words of a corpus are entries of the vocabulary.  For each vocabulary
string it is checked beforehand, once per process, that it stays one piece
when it stands alone and that merging its bytes gives exactly its own token.
Such words are then recognised by their hash, without any merging.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken

from rankworks.llm.arrays import Texts, ragged, run_hashes
from rankworks.llm.pretokens import SPLIT_PATTERN, merger, ranks_of_json, split

SLOTS = 20


@dataclass
class Tokens:
    """The tokens of a block: text i has ``ids[bounds[i]:bounds[i + 1]]``, if ids were asked for."""

    bounds: np.ndarray
    ids: np.ndarray | None


class Vocabulary:
    """A byte-level BPE ``.json`` file, with special tokens recognised inside texts."""

    def __init__(self, data: bytes) -> None:
        ranks, self.special = ranks_of_json(data)
        self.merger = merger(ranks)
        self.whole = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.apart = tiktoken.Encoding("words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})
        self.end = ranks[b"\0"]
        self.hash_at, self.id_at = self._prove(ranks)
        self.partial = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, bool)
        """For each id whether it holds only a part of a character's bytes."""
        self.partial[[i for token, i in ranks.items() if "\ufffd" in token.decode("utf-8", "replace") and "\ufffd".encode() not in token]] = True

    def _prove(self, ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """A table from hash to token id, of the strings that encode alone as one token."""
        strings, ids = [], []
        for token, i in ranks.items():
            try:
                strings.append(token.decode("utf-8"))
                ids.append(i)
            except UnicodeDecodeError:
                continue
        texts = Texts.of(pa.array(strings, pa.large_string()))
        starts = split(texts)
        one_piece = np.diff(np.searchsorted(starts, texts.bounds)) == 1
        proven = [n for n in np.flatnonzero(one_piece).tolist() if self.merger.encode_ordinary(strings[n]) == [ids[n]]]
        hashes = run_hashes(texts.codes, texts.bounds[:-1], texts.bounds[1:])[proven]
        hash_at, id_at = np.zeros(1 << SLOTS, np.uint64), np.zeros(1 << SLOTS, np.int64)
        # Where two strings want one slot the lower id stays; the other one is merged like any word.
        order = np.argsort(-np.array(ids)[proven], kind="stable")
        slot = hashes[order] >> np.uint64(64 - SLOTS)
        hash_at[slot] = hashes[order]
        id_at[slot] = np.array(ids)[proven][order]
        return hash_at, id_at

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has.

        The words are merged in one call, apart from each other by a character that none of them holds.
        """
        own = {n: self.merger.encode_to_numpy(w) for n, w in enumerate(words) if "\0" in w}
        ids = self.apart.encode_to_numpy("".join(("" if n in own else w) + "\0" for n, w in enumerate(words)) if own else "\0".join([*words, ""]))
        ends = np.flatnonzero(ids == self.end)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        if own:
            at = np.repeat(np.append(0, np.cumsum(sizes))[list(own)], [len(v) for v in own.values()])
            ids = np.insert(ids, at, np.concatenate(list(own.values())))
            sizes[list(own)] = [len(v) for v in own.values()]
        return ids, sizes

    def tokens(self, texts: Texts, ids: bool = True) -> Tokens:
        """The tokens of every text of the block, or only their numbers if ``ids`` is false."""
        starts = split(texts)
        ends = np.append(starts[1:], len(texts.codes))
        hashes = run_hashes(texts.codes, starts, ends)
        slot = hashes >> np.uint64(64 - SLOTS)
        first, length = self.id_at[slot], np.ones(len(starts), np.int64)
        rest = np.flatnonzero(self.hash_at[slot] != hashes)
        pool = [np.arange(int(self.id_at.max()) + 1)]
        if len(rest):
            _, at, of = np.unique(hashes[rest], return_index=True, return_inverse=True)
            at = rest[at]
            merged, sizes = self._merged([texts.string[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            length[rest] = sizes[of]
            first[rest] = (len(pool[0]) + np.cumsum(sizes) - sizes)[of]
            pool.append(merged)
        taken = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(length, out=taken[1:])
        bounds = taken[np.searchsorted(starts, texts.bounds)]
        found = Tokens(bounds, np.concatenate(pool)[ragged(first, length)].astype(np.uint32) if ids else None)
        if any(s in texts.string for s in self.special):
            return self._with_special(texts, found)
        return found

    def _with_special(self, texts: Texts, found: Tokens) -> Tokens:
        """Encode the texts that hold a special token as a whole, and leave the others as they are."""
        parts, sizes = [], np.diff(found.bounds)
        for n, (a, b) in enumerate(zip(texts.bounds.tolist(), texts.bounds[1:].tolist(), strict=False)):
            text = texts.string[a:b]
            if any(s in text for s in self.special):
                parts.append(self.whole.encode_to_numpy(text, allowed_special="all"))
                sizes[n] = len(parts[-1])
            elif found.ids is not None:
                parts.append(found.ids[found.bounds[n] : found.bounds[n + 1]])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return Tokens(bounds, None if found.ids is None else np.concatenate(parts).astype(np.uint32))


@functools.lru_cache(maxsize=2)
def vocabulary(data: bytes) -> Vocabulary:
    """The vocabulary of a file's bytes, prepared once per process."""
    return Vocabulary(data)
