"""Range asymmetric numeral system (rANS) coding of integer symbols with a
static frequency table.

A block is coded in interleaved lanes: symbol ``i`` belongs to lane
``i % lanes``, and each step codes one symbol per lane with array operations.
Every ``CHECKPOINT_STEPS`` steps the lanes' states and the place in the coded
words are recorded, so decoding can start there."""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20  # the frequencies of a table add up to 2**SCALE_BITS
LOWEST = np.uint64(1 << 31)  # lane states stay in [2**31, 2**63)
WORD = np.uint64(32)
SLOT = np.uint64((1 << SCALE_BITS) - 1)
CHECKPOINT_STEPS = 256


class Table(NamedTuple):
    frequency: np.ndarray  # of each symbol, uint64
    first_slot: np.ndarray  # of each symbol, uint64
    symbol: np.ndarray  # of each slot, uint32


class Block(NamedTuple):
    n: int
    lanes: int
    words: bytes  # coded 32-bit words
    states: bytes  # lane states at each checkpoint, 64 bits each
    places: list[int]  # words read before each checkpoint
    checksums: list[int]  # crc32 of the symbols from each checkpoint to the next


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to add up to ``2**SCALE_BITS``; every symbol that occurs
    keeps at least 1."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    if np.count_nonzero(counts) > size:
        raise ValueError(f"more than {size} distinct symbols")
    if not total:
        return np.zeros(len(counts), np.int64)
    scaled = np.where(counts > 0, np.maximum(1, (counts / total * size).astype(np.int64)), 0)
    surplus = int(scaled.sum()) - size
    if surplus < 0:
        scaled[np.argmax(scaled)] -= surplus
    # What the minimum of 1 added is taken from the frequent symbols in proportion.
    while surplus > 0:
        spare = np.maximum(scaled - 1, 0)
        cut = np.minimum(spare, spare * surplus // int(spare.sum()))
        if not cut.any():
            cut[np.argsort(-spare, kind="stable")[:surplus]] = 1
        scaled -= cut
        surplus -= int(cut.sum())
    return scaled


def table(frequencies: np.ndarray) -> Table:
    f = np.asarray(frequencies, np.int64)
    return Table(f.astype(np.uint64), (np.cumsum(f) - f).astype(np.uint64), np.repeat(np.arange(len(f), dtype=np.uint32), f))


def encode(symbols: np.ndarray, t: Table, max_lanes: int = 1024) -> Block:
    """Code ``symbols`` (all with a frequency above 0) as one block."""
    n = len(symbols)
    lanes = int(min(max_lanes, max(1, n // CHECKPOINT_STEPS)))
    steps = -(-n // lanes)
    state = np.full(lanes, LOWEST)
    frequency, first_slot = t.frequency[symbols], t.first_slot[symbols]
    emitted, marks = [], []
    for step in range(steps - 1, -1, -1):
        f, c = (x[step * lanes:(step + 1) * lanes] for x in (frequency, first_slot))
        x = state[:len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        emitted.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        quotient, rest = np.divmod(x, f)
        state[:len(f)] = (quotient << np.uint64(SCALE_BITS)) + rest + c
        if step % CHECKPOINT_STEPS == 0:
            marks.append(state.tobytes())
    before = np.cumsum([0, *map(len, emitted[::-1])])
    run = lanes * CHECKPOINT_STEPS
    return Block(
        n, lanes, np.concatenate([np.empty(0, np.uint32), *emitted[::-1]]).astype("<u4").tobytes(), b"".join(marks[::-1]),
        [int(before[s]) for s in range(0, steps, CHECKPOINT_STEPS)],
        [zlib.crc32(symbols[a:a + run].astype("<u4").tobytes()) for a in range(0, n, run)],
    )


def decode(block: Block, t: Table, checkpoint: int | None = None) -> np.ndarray:
    """The symbols of a block, or those from one checkpoint to the next.
    Raises ``ValueError`` where a checksum does not match."""
    if checkpoint is None:
        parts = [decode(block, t, k) for k in range(len(block.places))]
        return np.concatenate([np.empty(0, np.uint32), *parts])
    lanes, run = block.lanes, block.lanes * CHECKPOINT_STEPS
    state = np.frombuffer(block.states, np.uint64)[checkpoint * lanes:(checkpoint + 1) * lanes].copy()
    words, place = np.frombuffer(block.words, "<u4"), block.places[checkpoint]
    out = np.empty(min(run, block.n - checkpoint * run), np.uint32)
    for a in range(0, len(out), lanes):
        x = state[:min(lanes, len(out) - a)]
        slot = x & SLOT
        symbol = t.symbol[slot]
        out[a:a + lanes] = symbol
        x = t.frequency[symbol] * (x >> np.uint64(SCALE_BITS)) + slot - t.first_slot[symbol]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << WORD) | words[place:place + len(low)]
        place += len(low)
        state[:len(x)] = x
    if zlib.crc32(out.astype("<u4").tobytes()) != block.checksums[checkpoint]:
        raise ValueError(f"checksum mismatch after checkpoint {checkpoint}")
    return out
