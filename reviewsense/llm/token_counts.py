"""Count the tokens of texts under a byte-level BPE vocabulary with numpy.

Pieces of text that the vocabulary has not seen yet are merged together: all
their symbols stand in one flat array, and each step applies to every piece its
own lowest-ranked pair, wherever it occurs, until no piece has a known pair.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reviewsense.llm.token_files import byte_symbols, grouped

#: The pieces that byte-level BPE merges in, as its tokenizers define them.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words whose counts a task remembers.
KNOWN_WORDS = 400_000
#: Bytes of a piece from which merges are looked up by rank instead of in rounds.
LONG_PIECE = 2_000
#: Marks a word that cannot be counted apart from its neighbours.
TOGETHER = -(1 << 50)
NONE = np.int64(1 << 40)


class TokenCounter:
    """Token counts as the tokenizer of ``model`` (its JSON) gives them."""

    def __init__(self, model: str):
        parsed = json.loads(model)
        vocabulary = parsed["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        self.byte_ids = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        special = [t["content"] for t in parsed["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.pairs: dict[int, tuple[int, int]] | None = None
        self.first: dict[str, int] = {}
        self.later: dict[str, int] = {}

    def merged_long(self, piece: bytes) -> int:
        """How many symbols are left of one long piece.

        Rounds over a whole piece would take the square of its length. Here the pairs
        wait in order of rank, and a merge looks at its two neighbours only.
        """
        symbols = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        if self.pairs is None:
            self.pairs = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.made[self.ranks].tolist())))
        pairs, left, end = self.pairs, len(symbols), len(symbols)

        def waiting(i: int) -> tuple[int, int, int] | None:
            key = symbols[i] << 20 | symbols[after[i]]
            return (pairs[key][0], i, key) if key in pairs else None

        heap = [w for w in map(waiting, range(end - 1)) if w]
        heapq.heapify(heap)
        while heap:
            _, i, key = heapq.heappop(heap)
            j = after[i]
            if j >= end or symbols[i] << 20 | symbols[j] != key:
                continue
            symbols[i], symbols[j] = pairs[key][1], -1
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            left -= 1
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (found := waiting(k)):
                    heapq.heappush(heap, found)
        return left

    def merged(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each piece (none may be empty)."""
        long = [i for i, p in enumerate(pieces) if len(p) >= LONG_PIECE]
        if long:
            short = [p if len(p) < LONG_PIECE else b"a" for p in pieces]
            left = self.merged(short)
            left[long] = [self.merged_long(pieces[i]) for i in long]
            return left
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        left = np.array([len(p) for p in pieces], np.int64)
        owner = np.repeat(np.arange(len(pieces)), left)
        while len(symbols):
            key = symbols[:-1] << 20 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (owner[1:] == owner[:-1])
            rank = np.append(np.where(known, self.ranks[at], NONE), NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            least = np.minimum.reduceat(rank, starts)
            hits = np.flatnonzero((rank == np.repeat(least, sizes)) & (rank < NONE))
            # of a run such as "aaa", only every other pair can merge
            fresh_run = np.append(True, hits[1:] != hits[:-1] + 1)[: len(hits)]
            order = np.arange(len(hits))
            hits = hits[(order - np.maximum.accumulate(np.where(fresh_run, order, 0))) % 2 == 0]
            symbols[hits] = self.made[rank[hits]]
            np.subtract.at(left, owner[hits], 1)
            stays = np.repeat(least < NONE, sizes)
            stays[hits + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return left

    def _count(self, texts: list[str]) -> list[int]:
        """Counts of texts that are cut into pieces as a whole."""
        cut, specials = [], []
        for text in texts:
            parts = self.special.split(text)
            specials.append(len(parts) - 1)
            cut.append([p for part in parts for p in PIECES.findall(part)])
        pieces = list(set().union(*cut))
        sizes = dict(zip(pieces, self.merged([p.encode() for p in pieces]).tolist())) if pieces else {}
        return [n + sum(map(sizes.__getitem__, c)) for n, c in zip(specials, cut)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.

        A word after a single blank is cut the same way in any text, so its
        count is remembered. Texts with other white space between or around
        words are counted as a whole.
        """
        split = [t.split(" ") for t in texts]
        if len(self.first) + len(self.later) > KNOWN_WORDS:
            self.first, self.later = {}, {}
        for known, words, blank in (
            (self.first, {w[0] for w in split}, ""),
            (self.later, set().union(*(w[1:] for w in split)), " "),
        ):
            new = [w for w in words if w not in known]
            apart = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
            known.update(dict.fromkeys(new, TOGETHER))
            known.update(zip(apart, self._count([blank + w for w in apart])))
        totals = [self.first[w[0]] + sum(map(self.later.__getitem__, w[1:])) for w in split]
        whole = [i for i, n in enumerate(totals) if n < 0]
        for i, n in zip(whole, self._count([texts[i] for i in whole])):
            totals[i] = n
        return totals


def token_counts(docs: DataFrame, model: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``model`` is the JSON of a byte-level BPE tokenizer; its special strings
    count as one token each. Null texts count as empty. Each row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            for some in grouped(batch):
                texts = [t or "" for t in some.column(1).to_pylist()]
                found = np.array(counter.count(texts), np.int64)
                size = np.array([len(t.encode()) for t in texts], np.int64)
                yield pa.record_batch(
                    [some.column(0), pa.array(size), pa.array(found), pa.array(found > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
