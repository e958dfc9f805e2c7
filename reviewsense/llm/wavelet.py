"""Wavelet matrix files: token ids that answer queries in compressed form.

Level by level, from the highest bit of the ids, the matrix stores that bit of
every token and then moves the tokens with a 0 before those with a 1, keeping
their order. Counting ones up to a position (rank) follows a token down the
levels; finding the k-th one or zero (select) follows it back up. A file holds
the levels in blocks that are compressed one by one, so a query reads only the
blocks it touches.

Layout: ``WVM1``, header length (8 bytes), header (JSON), then the parts it
names by offset and length: the documents as an Arrow stream and the blocks.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"WVM1"
#: Bits of a level in one compressed block.
BLOCK = 1 << 18


def write_wavelet(out: BinaryIO, tokens: np.ndarray, docs: pa.Table, bits: int) -> None:
    """Write ``tokens`` (each below ``2 ** bits``) and the table of documents."""
    pack = zstandard.ZstdCompressor(level=1)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as stream:
        stream.write_table(docs)
    parts = [pack.compress(sink.getvalue().to_pybytes())]
    levels, order = [], tokens.astype(np.uint16 if bits <= 16 else np.uint32)
    for level in range(bits - 1, -1, -1):
        ones = (order & order.dtype.type(1 << level)) != 0
        packed = np.packbits(ones, bitorder="little")
        before = [0]
        for at in range(0, len(packed), BLOCK // 8):
            block = packed[at : at + BLOCK // 8]
            before.append(before[-1] + int(np.bitwise_count(block).sum()))
            parts.append(pack.compress(block.tobytes()))
        levels.append({"zeros": len(order) - before[-1], "before": before})
        order = np.concatenate([order[~ones], order[ones]])
    head = json.dumps({"n": len(tokens), "levels": levels, "lengths": [len(p) for p in parts]}).encode()
    out.write(MAGIC + len(head).to_bytes(8, "little") + head)
    for part in parts:
        out.write(part)


class WaveletFile:
    """Queries over one file, an open binary file that can seek."""

    def __init__(self, source: BinaryIO, cached_blocks: int = 64):
        if source.read(4) != MAGIC:
            raise ValueError("not a wavelet matrix file")
        size = int.from_bytes(source.read(8), "little")
        head = json.loads(source.read(size))
        self.n, self.levels = head["n"], head["levels"]
        self._source = source
        self._lengths = head["lengths"]
        self._offsets = (np.cumsum([0, *self._lengths]) + 12 + size).tolist()
        self._per_level = -(-self.n // BLOCK)
        self._bits = lru_cache(cached_blocks)(self._load)

    def _part(self, i: int) -> bytes:
        self._source.seek(self._offsets[i])
        return zstandard.ZstdDecompressor().decompress(self._source.read(self._lengths[i]))

    def docs(self) -> pa.Table:
        return pa.ipc.open_stream(self._part(0)).read_all()

    def _load(self, level: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        bits = np.unpackbits(np.frombuffer(self._part(1 + level * self._per_level + block), np.uint8), bitorder="little")
        return bits, np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a level."""
        block, rest = divmod(i, BLOCK)
        return self.levels[level]["before"][block] + (int(self._bits(level, block)[1][rest]) if rest else 0)

    def _find(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` of a level."""
        before = np.array(self.levels[level]["before"])
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.n) - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = self._bits(level, block)[0][: self.n - block * BLOCK]
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - before[block]])

    def _down(self, level: int, bit: int, i: int) -> int:
        ones = self._ones(level, i)
        return self.levels[level]["zeros"] + ones if bit else i - ones

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for level in range(len(self.levels)):
            block, rest = divmod(i, BLOCK)
            bit = int(self._bits(level, block)[0][rest])
            token = token << 1 | bit
            i = self._down(level, bit, i)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        if token >> len(self.levels):
            return 0, 0
        for level in range(len(self.levels)):
            bit = token >> (len(self.levels) - 1 - level) & 1
            start, end = self._down(level, bit, start), self._down(level, bit, end)
        return start, end

    def rank(self, token: int, i: int) -> int:
        """How often ``token`` occurs before position ``i``."""
        start, end = self._range(token, i)
        return end - start

    def count(self, token: int) -> int:
        return self.rank(token, self.n)

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``token``."""
        start, end = self._range(token, self.n)
        if not 0 <= k < end - start:
            raise IndexError(k)
        i = start + k
        for level in range(len(self.levels) - 1, -1, -1):
            bit = token >> (len(self.levels) - 1 - level) & 1
            i = self._find(level, bit, i - self.levels[level]["zeros"] * bit)
        return i

    def tokens(self) -> np.ndarray:
        """All tokens in order, rebuilt from the lowest level up."""
        out = np.zeros(self.n, np.uint32)
        for level in range(len(self.levels) - 1, -1, -1):
            first = 1 + level * self._per_level
            packed = b"".join(map(self._part, range(first, first + self._per_level)))
            ones = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little", count=self.n).astype(bool)
            zeros = self.levels[level]["zeros"]
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | np.uint32(1 << (len(self.levels) - 1 - level))
            out = above
        return out
