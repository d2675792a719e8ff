"""Context-mixing range coder for token ids.

Ids are coded in blocks that share nothing, so blocks are coded side by side, one array lane each. Three predictions are
mixed: the id that last followed the two ids before it (order 2), the id that last followed the one before it (order 1), and
adaptive frequencies of ids (order 0). How far each guess is trusted is learnt per block from how often guesses of the same
confidence came true. BPE ids are roughly sorted by frequency, so order 0 keeps frequencies for 32 ranges of ids: single ids
first, then ever wider ranges.
"""

from __future__ import annotations

import zlib

import numpy as np

SLOTS = 1024
LANES = 8192
RANGES = 32
SINGLE = 12
TOTAL = 1 << 15
SPEED = 5
LEAST_SPAN = np.uint64(1 << 32)
LARGEST_VOCABULARY = 1 << 20
U = np.uint64


def id_ranges(vocabulary: int) -> np.ndarray:
    """First id of each range, and the end of the last."""
    if not 0 < vocabulary <= LARGEST_VOCABULARY:
        raise ValueError(f"vocabulary must be 1 to {LARGEST_VOCABULARY}")
    single = min(SINGLE, vocabulary)
    return np.unique(np.r_[np.arange(single), np.round(np.geomspace(single, vocabulary, RANGES - SINGLE + 1))]).astype(np.int64)


class Predictor:
    """Adaptive state of all lanes. Coder and decoder call ``guess`` and ``learn`` in the same order."""

    # Frequencies move towards these: nearly everything in one range, and at least 1 in every other.
    goals = np.where(np.arange(RANGES) > np.arange(RANGES)[:, None], TOTAL - RANGES, 0).astype(np.int16) + np.arange(RANGES, dtype=np.int16)

    def __init__(self, lanes: int, vocabulary: int):
        self.edges = id_ranges(vocabulary)
        self.width = np.diff(self.edges)
        self.range_of = np.repeat(np.arange(len(self.width)), self.width)
        self.slot, self.level, self.row = (np.arange(lanes) * n for n in (SLOTS, 8, RANGES))
        self.follows = np.zeros((2, lanes * SLOTS), np.int32)  # id * 8 + confidence
        self.trust = np.full((2, lanes * 8), 1 << 14)
        self.starts = np.tile((np.arange(RANGES) * (TOTAL // RANGES)).astype(np.int16), (lanes, 1))
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def guess(self) -> None:
        self.at = (self.slot + (self.last * 0x9E3779B1 + self.before * 0x85EBCA6B >> 15 & SLOTS - 1), self.slot + (self.last * 0x9E3779B1 >> 15 & SLOTS - 1))
        self.found = self.follows[0][self.at[0]], self.follows[1][self.at[1]]
        self.guesses = self.found[0] >> 3, self.found[1] >> 3
        self.sure = self.level + (self.found[0] & 7), self.level + (self.found[1] & 7)
        self.differ = self.guesses[0] != self.guesses[1]
        first = self.trust[0][self.sure[0]]
        self.shares = first, (65536 - first) * self.trust[1][self.sure[1]] * self.differ >> 16

    def part(self, hit: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size, out of 65536, of the guess that came true, or of none."""
        one, two = self.shares
        both = one + two
        return np.where(hit, 0, np.where(second, one, both)), np.where(hit, one, np.where(second, two, 65536 - both))

    def frequency(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flat = self.starts.reshape(-1)
        start = flat[self.row + kind].astype(np.int64)
        end = np.where(kind == RANGES - 1, TOTAL, flat[self.row + np.minimum(kind + 1, RANGES - 1)].astype(np.int64))
        return start, end - start

    def kind_at(self, value: np.ndarray) -> np.ndarray:
        """The range whose frequency interval holds ``value``."""
        flat, at, step = self.starts.reshape(-1), self.row.copy(), RANGES // 2
        while step:
            at += step * (flat[at + step] <= value)
            step //= 2
        return at - self.row

    def learn(self, ids: np.ndarray, kind: np.ndarray) -> None:
        true = self.guesses[0] == ids, self.guesses[1] == ids
        for order, learns in ((0, True), (1, self.differ & ~true[0])):
            found, trust = self.found[order], self.trust[order][self.sure[order]]
            self.follows[order][self.at[order]] = np.where(true[order], found + ((found & 7) < 7), ids * 8 + 1)
            self.trust[order][self.sure[order]] = trust + ((np.where(true[order], 62000, 600) - trust >> SPEED) * learns)
        step = self.goals[kind]
        step -= self.starts
        step >>= SPEED
        self.starts += step
        self.before, self.last = self.last, ids


def encode_lanes(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Code each row of ``ids``."""
    lanes, n = ids.shape
    model, columns = Predictor(lanes, vocabulary), np.ascontiguousarray(ids.T)
    low, span = np.zeros(lanes, U), np.full(lanes, ~U(0))
    out, used = np.empty((lanes, 3 * n + 8), "<u2"), np.zeros(lanes, np.int64)

    def settle() -> None:
        """Write 16 bits for lanes whose interval is narrow; one that lies across a boundary is cut there."""
        while len(at := np.flatnonzero(span < LEAST_SPAN)):
            bottom, width = low[at], span[at]
            width = np.where((bottom ^ (bottom + width)) >> U(48) == 0, width, (~bottom + U(1)) & (LEAST_SPAN - U(1)))
            out[at, used[at]] = bottom >> U(48)
            used[at] += 1
            low[at], span[at] = bottom << U(16), width << U(16)

    for one in columns:
        model.guess()
        hit = model.guesses[0] == one
        second = (model.guesses[1] == one) & ~hit
        start, size = model.part(hit, second)
        unit = span >> U(16)
        low += unit * start.astype(U)
        span = unit * size.astype(U)
        settle()
        kind, known = model.range_of[one], hit | second
        start, size = model.frequency(kind)
        unit = span >> U(15)
        low += unit * np.where(known, 0, start).astype(U)
        span = unit * np.where(known, TOTAL, size).astype(U) // np.where(known, 1, model.width[kind]).astype(U)
        low += span * np.where(known, 0, one - model.edges[kind]).astype(U)
        settle()
        model.learn(one, kind)
    for shift in (48, 32, 16, 0):
        out[np.arange(lanes), used] = low >> U(shift) & U(0xFFFF)
        used += 1
    return [row[:k].tobytes() for row, k in zip(out, used)]


def decode_lanes(coded: list[bytes], n: int, vocabulary: int) -> np.ndarray:
    """The first ``n`` ids of each coded row."""
    lanes, longest = len(coded), max(map(len, coded)) // 2
    words = np.zeros((lanes, longest + 1), "<u2")
    for row, data in zip(words, coded):
        row[:len(data) // 2] = np.frombuffer(data, "<u2")
    model, ids = Predictor(lanes, vocabulary), np.empty((n, lanes), np.int64)
    low, span, code = np.zeros(lanes, U), np.full(lanes, ~U(0)), np.zeros(lanes, U)
    for k in range(4):
        code = code << U(16) | words[:, min(k, longest)].astype(U)
    used = np.full(lanes, 4)

    def settle() -> None:
        while len(at := np.flatnonzero(span < LEAST_SPAN)):
            bottom, width = low[at], span[at]
            width = np.where((bottom ^ (bottom + width)) >> U(48) == 0, width, (~bottom + U(1)) & (LEAST_SPAN - U(1)))
            code[at] = code[at] << U(16) | words[at, np.minimum(used[at], longest)].astype(U)
            used[at] += 1
            low[at], span[at] = bottom << U(16), np.maximum(width << U(16), U(1 << 16))  # never 0, also in damaged data

    for one in ids:
        model.guess()
        unit = span >> U(16)
        value = np.minimum((code - low) // unit, U(65535)).astype(np.int64)
        hit = value < model.shares[0]
        second = ~hit & (value < model.shares[0] + model.shares[1])
        start, size = model.part(hit, second)
        low += unit * start.astype(U)
        span = unit * size.astype(U)
        settle()
        known, unit = hit | second, span >> U(15)
        kind = model.kind_at(np.minimum((code - low) // unit, U(TOTAL - 1)).astype(np.int64))
        kind = np.minimum(kind, len(model.width) - 1)
        start, size = model.frequency(kind)
        width = np.where(known, 1, model.width[kind]).astype(U)
        low += unit * np.where(known, 0, start).astype(U)
        span = unit * np.where(known, TOTAL, size).astype(U) // width
        inside = np.minimum((code - low) // span, width - U(1))
        low += span * inside
        settle()
        one[:] = np.where(hit, model.guesses[0], np.where(second, model.guesses[1], model.edges[kind] + inside.astype(np.int64)))
        model.learn(one, model.range_of[one])
    return ids.T


def encode_blocks(ids: np.ndarray, vocabulary: int, block: int) -> list[tuple[int, int, bytes]]:
    """Cut ids into blocks and code them: number of ids, CRC-32 of the ids (little-endian, 32 bits each), and data."""
    if len(ids) and int(ids.max()) >= vocabulary:
        raise ValueError("an id lies outside the vocabulary")
    coded = []
    for first in range(0, len(ids), LANES * block):
        part = ids[first:first + LANES * block]
        length = min(block, len(part))
        rows = np.zeros((-(-len(part) // length), length), np.int64)
        rows.reshape(-1)[:len(part)] = part
        for at, data in enumerate(encode_lanes(rows, vocabulary)):
            own = part[at * length:(at + 1) * length]
            coded.append((len(own), zlib.crc32(own.astype("<u4").tobytes()), data))
    return coded


def decode_blocks(blocks: list[tuple[int, int, bytes]], vocabulary: int) -> np.ndarray:
    """Ids of coded blocks, each checked against its checksum."""
    found = [np.empty(0, "<u4")]
    for first in range(0, len(blocks), LANES):
        part = blocks[first:first + LANES]
        rows = decode_lanes([data for _, _, data in part], max(n for n, _, _ in part), vocabulary).astype("<u4")
        for row, (n, checksum, _) in zip(rows, part):
            if zlib.crc32(row[:n].tobytes()) != checksum:
                raise ValueError("a block does not match its checksum")
            found.append(row[:n])
    return np.concatenate(found)
