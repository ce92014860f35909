"""Context-mixing range coder for token ids; many blocks are coded side by side.

Blocks are independent: each starts with a fresh coder and a fresh model, whose
order 0 is a table of id frequencies that all blocks are given. One step codes the
next id of every block, so all arithmetic is on arrays with one entry per block.
"""

from __future__ import annotations

import numpy as np

#: Ids per block; the last block of a run may be shorter.
BLOCK_IDS = 4096
#: Ids are below this.
IDS = 1 << 16
CONTEXTS = 4096
#: Parts of an interval: 10 bits for the mix of orders, 18 for the frequencies of ids.
SHARE_BITS = 18
TOTAL_BITS = 10 + SHARE_BITS
U64 = np.uint64


def id_shares(ids: np.ndarray) -> np.ndarray:
    """Frequencies of ``ids``, scaled to a sum of ``2**SHARE_BITS``; every id that occurs has a share."""
    counts = np.bincount(ids, minlength=IDS)
    spare = (1 << SHARE_BITS) - np.count_nonzero(counts)
    shares = (counts > 0) + counts * spare // max(len(ids), 1)
    shares[counts.argmax()] += (1 << SHARE_BITS) - shares.sum()
    return shares.astype(np.uint32)


class MixedModel:
    """Predicts the next id of each block from the previous none, one and two ids.

    Orders 1 and 2 name the id that last followed the context, weighted by how
    often guesses of the same confidence came true; the rest of the
    probability goes to order 0, the given frequencies of the ids.
    """

    def __init__(self, blocks: int, shares: np.ndarray) -> None:
        self.rows = np.arange(blocks)
        self.context_rows = self.rows * CONTEXTS
        self.level_rows = self.rows * 8
        #: For each context of orders 1 and 2 the id that last followed, and above it how often that guess came true.
        self.cells = [np.zeros(blocks * CONTEXTS, np.uint32) for _ in range(2)]
        self.hits = [np.full(blocks * 8, start, np.int64) for start in (6000, 9000)]
        self.shares = shares.astype(np.int64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.slots = np.repeat(np.arange(IDS, dtype=np.uint16), shares)
        self.previous = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        """Set guesses and weights (of 1024) of orders 1 and 2 for the next id of every block."""
        one = self.context_rows + (self.previous * 40503 >> 4) % CONTEXTS
        two = self.context_rows + ((self.previous * 40503 ^ self.before * 30011) >> 4) % CONTEXTS
        self.at = one, two
        found = [table.take(at).astype(np.int64) for table, at in zip(self.cells, self.at)]
        self.guess = [cell & 0xFFFF for cell in found]
        self.trust = [cell >> 16 for cell in found]
        self.level = [self.level_rows + trust for trust in self.trust]
        self.chance = [table.take(level) for table, level in zip(self.hits, self.level)]
        self.weight2 = self.chance[1] >> 6
        self.weight1 = (self.chance[0] * (1008 - self.weight2) >> 16) * (self.guess[0] != self.guess[1])
        self.rest = 1024 - self.weight1 - self.weight2

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of the interval."""
        size = self.rest * self.shares.take(ids)
        start = (1024 - self.rest << SHARE_BITS) + self.rest * self.starts.take(ids)
        by_one = (ids == self.guess[0]) & (self.weight1 > 0)
        by_two = (ids == self.guess[1]) & (self.weight2 > 0)
        start = np.where(by_two, 0, np.where(by_one, self.weight2 << SHARE_BITS, start))
        size = np.where(by_two, self.weight2 << SHARE_BITS, np.where(by_one, self.weight1 << SHARE_BITS, size))
        return start, size

    def lookup(self, points: np.ndarray) -> np.ndarray:
        """The ids whose parts of the interval hold ``points``."""
        mixed = points >> SHARE_BITS
        inside = np.maximum(points - (1024 - self.rest << SHARE_BITS), 0) // self.rest
        ids = self.slots.take(inside).astype(np.int64)
        by_order = np.where(mixed < self.weight2, self.guess[1], self.guess[0])
        return np.where(mixed < 1024 - self.rest, by_order, ids)

    def update(self, ids: np.ndarray) -> None:
        """Learn the ids that came."""
        for order in (0, 1):
            hit = ids == self.guess[order]
            chance = self.chance[order]
            self.hits[order][self.level[order]] = chance + ((hit * 60000 - chance) >> 5)
            self.cells[order][self.at[order]] = ids | np.minimum(self.trust[order] + 1, 7) * hit << 16
        self.before, self.previous = self.previous, ids

    def keep(self, blocks: int) -> None:
        """Go on with the first ``blocks`` blocks only."""
        self.rows, self.context_rows, self.level_rows = (
            x[:blocks] for x in (self.rows, self.context_rows, self.level_rows)
        )
        self.previous, self.before = self.previous[:blocks], self.before[:blocks]


def _lengths(n: int) -> list[int]:
    return [min(BLOCK_IDS, n - start) for start in range(0, n, BLOCK_IDS)]


def encode(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code ids in blocks of ``BLOCK_IDS``, one byte string per block; each id needs a share in ``shares``."""
    lengths = _lengths(len(ids))
    blocks = len(lengths)
    if not blocks:
        return []
    padded = np.zeros(blocks * BLOCK_IDS, np.uint16)
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T)
    words = np.zeros((blocks, BLOCK_IDS + 3), np.uint32)
    used = np.zeros(blocks, np.int64)
    low, width = np.zeros(blocks, U64), np.full(blocks, 2**64 - 1, U64)
    model = MixedModel(blocks, shares)

    def close(block: int) -> None:
        words[block, used[block]], words[block, used[block] + 1] = low[block] >> U64(32), low[block] & U64(2**32 - 1)
        used[block] += 2

    for step in range(lengths[0]):
        if step == lengths[-1] and blocks > 1:  # only the last block can be short
            close(blocks - 1)
            model.keep(blocks - 1)
            low, width = low[:-1], width[:-1]
        now = steps[step, : len(low)].astype(np.int64)
        model.predict()
        start, size = model.interval(now)
        unit = width >> U64(TOTAL_BITS)
        moved = low + unit * start.astype(U64)
        for block in np.flatnonzero(moved < low).tolist():  # carry into words already written
            at = used[block] - 1
            while words[block, at] == 0xFFFFFFFF:
                words[block, at] = 0
                at -= 1
            words[block, at] += 1
        low, width = moved, unit * size.astype(U64)
        out = np.flatnonzero(width < U64(2**32))
        words[out, used[out]] = low[out] >> U64(32)
        used[out] += 1
        low[out] <<= U64(32)
        width[out] <<= U64(32)
        model.update(now)
    for block in range(len(low)):
        close(block)
    return [words[block, : used[block]].astype("<u4").tobytes() for block in range(blocks)]


def decode(coded: list[bytes], n: int, shares: np.ndarray) -> np.ndarray:
    """The ``n`` ids that ``encode`` made ``coded`` from with the same ``shares``."""
    lengths = _lengths(n)
    blocks = len(lengths)
    if not blocks:
        return np.zeros(0, np.uint16)
    words = np.zeros((blocks, max(map(len, coded)) // 4 + 2), U64)
    for block, data in enumerate(coded):
        words[block, : len(data) // 4] = np.frombuffer(data, "<u4")
    point = words[:, 0] << U64(32) | words[:, 1]
    used, width = np.full(blocks, 2), np.full(blocks, 2**64 - 1, U64)
    steps = np.zeros((BLOCK_IDS, blocks), np.uint16)
    model = MixedModel(blocks, shares)
    for step in range(lengths[0]):
        if step == lengths[-1] and blocks > 1:
            model.keep(blocks - 1)
            point, width = point[:-1], width[:-1]
        model.predict()
        unit = width >> U64(TOTAL_BITS)
        ids = model.lookup(np.minimum(point // unit, U64(2**TOTAL_BITS - 1)).astype(np.int64))
        start, size = model.interval(ids)
        point, width = point - unit * start.astype(U64), unit * size.astype(U64)
        more = np.flatnonzero(width < U64(2**32))
        point[more] = point[more] << U64(32) | words[more, used[more]]
        width[more] <<= U64(32)
        used[more] += 1
        steps[step, : len(ids)] = ids
        model.update(ids)
    return steps.T.ravel()[:n]
