"""Write a corpus as files of token ids, in order of document id."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewsense.llm.common import settle
from reviewsense.llm.wavelet import WaveletFile, write_wavelet

#: A file is closed once it has so many tokens.
FILE_TOKENS = 1 << 22
#: Words whose ids a task remembers.
KNOWN_WORDS = 300_000
#: Texts are encoded in groups of about so many bytes.
GROUP_BYTES = 1 << 20


#: Words of unaccented or precomposed Latin letters, with ASCII signs other than ' behind them.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
PROBES = ("Word", "Größe.", "ÉTÉ,", "a", "thorinthedbleing", "word!!", "ab.%%%", "Été$$$", "x-", "y_`^~", "z&#(*)+/:;<=>?@[\\]{|}\"")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordEncoder:
    """Token ids of texts, for tokenizers that part words at white space.

    Each different word is encoded once by the tokenizer and remembered. Plain
    words skip the tokenizer's normalisation and cutting, which take most of its
    time, and go to its model at once, if both ways agree on ``PROBES``.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        #: The narrowest type that holds every id.
        self.id_type = np.dtype("<u2" if self.bits <= 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}
        self.symbols = byte_symbols()
        self.direct = False
        whole = [self._ids([w])[0] for w in PROBES]
        self.direct = True
        self.direct = whole == [self._ids([w])[0] for w in PROBES]

    def _piece(self, piece: str) -> bytes:
        if piece not in self.pieces:
            told = piece if piece.isascii() else "".join(map(self.symbols.__getitem__, piece.encode()))
            self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(told)]).tobytes()
        return self.pieces[piece]

    def _ids(self, words: list[str]) -> list[bytes]:
        plain = [PLAIN.fullmatch(w) if self.direct else None for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, m in zip(words, plain) if not m], add_special_tokens=False))
        return [
            self._piece(m[1].lower()) + self._piece(m[2]) if m else array("I", next(others).ids).tobytes() for m in plain
        ]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` behind it, and how many each has.

        Null texts are empty. When the memory is full, only words not met since it was
        last full are forgotten.
        """
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        if len(self.known) > KNOWN_WORDS // 2:
            self.known, self.older, self.pieces = {}, self.known, {"": b""}
        known, older, used = self.known, self.older, words.dictionary.to_pylist()
        new = [w for w in used if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        new = [w for w in new if w not in older]
        known.update(zip(new, self._ids(new)))
        coded = [known[w] for w in used]
        size = np.array([len(c) // 4 for c in coded], np.int64)
        ids, place = np.frombuffer(b"".join(coded), "<u4"), words.indices.to_numpy()
        held = size[place]
        sums = np.append(0, np.cumsum(held))
        ends = sums[split.offsets.to_numpy() - split.offsets[0].as_py()]
        length, every = np.diff(ends), np.arange(sums[-1])
        tokens = np.full(len(every) + len(texts), end_id, self.id_type)
        source = every + np.repeat((np.cumsum(size) - size)[place] - sums[:-1], held)
        tokens[every + np.repeat(np.arange(len(texts)), length)] = ids[source]
        return tokens, length + 1


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this Python worker; its known words outlive a task."""
    return WordEncoder(model)


def grouped(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``GROUP_BYTES`` of text (its second column)."""
    sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)], dtype=np.int64)
    group = np.cumsum(sizes) // GROUP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def write_token_files(docs: DataFrame, model: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` and write wavelet matrix files below ``folder``.

    ``model`` is the tokenizer's JSON. Documents are dealt out and sorted by
    ``doc_id``, null first; equal ids follow each other by text. Each document
    ends with ``end_id``; null texts are empty. Returns one row per file:
    ``path, start, n_tokens``, ``start`` being the tokens of all files before it.
    A task that runs again writes files of its own, and only those of the
    attempt that succeeded are listed. Empty input writes no file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        part, start, number = TaskContext.get().partitionId(), 0, 0
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        ids, lengths, held = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal start, number, ids, lengths, held
            tokens = np.concatenate(held)
            held = []
            table = pa.table({"doc_id": pa.concat_arrays(ids), "n_tokens": pa.array(np.concatenate(lengths))})
            name = f"part-{part:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.wvm"
            with files.open_output_stream(f"{root}/{name}") as out:
                write_wavelet(out, tokens, table, encoder.bits)
            row = pa.record_batch(
                [pa.array([part], pa.int64()), pa.array([start], pa.int64()), pa.array([len(tokens)], pa.int64()), pa.array([f"{folder}/{name}"])],
                ["part", "within", "n_tokens", "path"],
            )
            start, number, ids, lengths = start + len(tokens), number + 1, [], []
            return row

        for batch in batches:
            for some in grouped(batch):
                tokens, length = encoder.encode(some.column(1), end_id)
                ids.append(some.column(0))
                lengths.append(length)
                held.append(tokens)
                if sum(map(len, held)) >= FILE_TOKENS:
                    yield close()
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = settle(ordered.mapInArrow(run, "part long, within long, n_tokens long, path string"), "token-files")
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("part").alias("of_part"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    return settle(
        files.join(bases, F.col("part") == F.col("of_part")).select("path", (F.col("base") + F.col("within")).alias("start"), "n_tokens"),
        "token-index",
    )


def read_token_files(index: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Each document in the files of ``index``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, name = FileSystem.from_uri(path)
                with files.open_input_file(name) as source:
                    shard = WaveletFile(source)
                    docs, tokens = shard.docs().combine_chunks(), memoryview(shard.tokens().astype("<u4")).cast("B")
                lengths = docs["n_tokens"].to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.record_batch(
                    [docs["doc_id"].combine_chunks(), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    dealt = index.select("path", "start").repartition(max(1, min(10_000, index.count())))
    return dealt.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
