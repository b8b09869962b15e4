"""Byte-pair merges of many short pieces at once.

Pieces of similar length form a padded matrix of symbols.  In each round every
row merges its leftmost pair of lowest rank, found through a hash table of
pairs, and closes the gap; rows without a pair left are finished.  A piece too
long for a matrix is merged with a heap in the same order.
"""

from __future__ import annotations

import base64
import heapq
import json

import numpy as np

_NONE = np.int32(2**31 - 1)
_PAD = np.int64(2**31 - 1)
_EMPTY = np.uint64(2**64 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Longest piece, in bytes, that is merged in a matrix.
MAX_WIDTH = 192
#: Symbols in one matrix, so that it stays in the processor's cache.
_BLOCK = 1 << 18


class PairRanks:
    """A hash table from two neighbouring symbols to the rank of their merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys = self._key(left, right)
        bits = max(4, int(np.ceil(np.log2(4 * max(1, len(keys))))))
        self._shift, self._mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self._keys = np.full(1 << bits, _EMPTY)
        self._ranks = np.full(1 << bits, _NONE)
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self._keys[slot[todo]] == _EMPTY]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self._keys[slot[placed]] = keys[placed]
            self._ranks[slot[placed]] = rank[placed]
            todo = np.setdiff1d(todo, placed, assume_unique=True)
            slot[todo] = (slot[todo] + 1) & self._mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; the largest int32 where they do not merge."""
        keys = self._key(left, right)
        slot = self._slot(keys)
        found = self._keys[slot]
        ranks = np.where(found == keys, self._ranks[slot], _NONE)
        rest = np.flatnonzero((found != keys) & (found != _EMPTY))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & self._mask
            found = self._keys[slot[rest]]
            hit = found == keys[rest]
            ranks[rest[hit]] = self._ranks[slot[rest[hit]]]
            rest = rest[~hit & (found != _EMPTY)]
        return ranks


class BytePairEncoder:
    """Turns byte strings into ids: little-endian unsigned 32-bit numbers.

    ``inner`` and ``final`` give the first symbol of each byte value inside a
    piece and at its end; ``merged`` gives the id that the merge of a rank makes;
    ``whole`` holds pieces that are a single id whatever their merges.
    """

    def __init__(self, inner: np.ndarray, final: np.ndarray, pairs: PairRanks,
                 merged: np.ndarray, whole: dict[bytes, int] | None = None):
        self._inner, self._final = inner.astype(np.int64), final.astype(np.int64)
        self._pairs, self._merged, self._whole = pairs, merged.astype(np.int64), whole or {}

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairEncoder:
        """From lines of a base64 token and its rank, which is also its id."""
        ranks = read_ranks(path)
        found = [(ranks[token[:cut]], ranks[token[cut:]], rank)
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks]
        left, right, rank = np.array(found, dtype=np.int64).T
        single = np.array([ranks[bytes([b])] for b in range(256)])
        return cls(single, single, PairRanks(left, right, rank.astype(np.int32)),
                   np.arange(max(ranks.values()) + 1), ranks)

    @classmethod
    def from_tokenizer_file(cls, path: str) -> BytePairEncoder:
        """From a tokenizer's JSON file with byte-level symbols and a suffix at a word's end."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        symbols = byte_symbols()
        ids = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], dtype=np.int64)
        return cls(np.array([vocab[symbols[b]] for b in range(256)]),
                   np.array([vocab[symbols[b] + suffix] for b in range(256)]),
                   PairRanks(ids[:, 0], ids[:, 1], np.arange(len(ids), dtype=np.int32)), ids[:, 2])

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece; an empty piece has none."""
        out: list[bytes] = [b""] * len(pieces)
        todo = []
        for i, piece in enumerate(pieces):
            known = self._whole.get(piece)
            if known is not None:
                out[i] = known.to_bytes(4, "little")
            elif piece:
                todo.append(i)
        todo.sort(key=lambda i: len(pieces[i]))
        first = 0
        while first < len(todo):
            # Rows of about the same length: the widest is at most a quarter wider.
            shortest = len(pieces[todo[first]])
            if shortest > MAX_WIDTH:
                out[todo[first]] = self._merge_long(pieces[todo[first]])
                first += 1
                continue
            widest = min(MAX_WIDTH, max(shortest + 2, shortest * 5 // 4))
            last, end = first, min(len(todo), first + max(1, _BLOCK // widest))
            while last < end and len(pieces[todo[last]]) <= widest:
                last += 1
            rows = todo[first:last]
            for i, ids in zip(rows, self._merge_rows([pieces[i] for i in rows])):
                out[i] = ids
            first = last
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        symbols = np.full((len(pieces), width), _PAD)
        symbols[filled] = self._inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[np.arange(len(pieces)), lengths - 1] = self._final[data[ends]]
        rows = np.arange(len(pieces))
        ranks = self._pairs(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(rows), width - 1)
        done: list[bytes] = [b""] * len(pieces)
        while True:
            if ranks.shape[1]:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
                live = best != _NONE
            else:
                live = np.zeros(len(rows), dtype=bool)
            if not live.all():
                over = symbols[~live]
                counts = 4 * np.concatenate([[0], np.cumsum((over != _PAD).sum(axis=1))])
                ids = over[over != _PAD].astype("<u4").tobytes()
                for row, a, b in zip(rows[~live].tolist(), counts[:-1].tolist(), counts[1:].tolist()):
                    done[row] = ids[a:b]
                if not live.any():
                    return done
                rows, symbols, ranks, at, best = rows[live], symbols[live], ranks[live], at[live], best[live]
            each = np.arange(len(rows))
            symbols[each, at] = self._merged[best]
            symbols = _without(symbols, at + 1)
            ranks = _without(ranks, at)
            for where in (at - 1, at):
                near = np.flatnonzero((where >= 0) & (where < ranks.shape[1]))
                left = where[near]
                ranks[near, left] = self._pairs(symbols[near, left], symbols[near, left + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        data = np.frombuffer(piece, dtype=np.uint8)
        symbols = self._inner[data]
        symbols[-1] = self._final[data[-1]]
        first = self._pairs(symbols[:-1], symbols[1:])
        heap = [(rank, i) for i, rank in enumerate(first.tolist()) if rank != _NONE]
        heapq.heapify(heap)
        size, ids = len(symbols), symbols.tolist()
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank_at = first.tolist() + [int(_NONE)]
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or rank_at[i] != rank:
                continue
            gone = following[i]
            ids[i], ids[gone] = int(self._merged[rank]), -1
            following[i] = following[gone]
            if following[i] < size:
                before[following[i]] = i
            rank_at[gone] = int(_NONE)
            for a in (before[i], i):
                if a < 0:
                    continue
                b = following[a]
                new = int(self._pairs(np.array([ids[a]]), np.array([ids[b]]))[0]) if b < size else int(_NONE)
                rank_at[a] = new
                if new != _NONE:
                    heapq.heappush(heap, (new, a))
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix with one column taken out of each row."""
    keep = np.ones(matrix.shape, dtype=bool)
    keep[np.arange(len(matrix)), column] = False
    return matrix[keep].reshape(len(matrix), -1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the others for characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]
