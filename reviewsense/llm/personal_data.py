"""Find personal data in texts: fixed patterns, and a tagger for other forms.

The tagger reads overlapping windows around digits and ``@``, which every kind
of personal data here contains. Where windows overlap their scores are averaged,
and the best tags are found over the whole stretch, so a span is never cut at
the edge of a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.common import settle
from reviewsense.llm.spans import Span, find_spans
from reviewsense.llm.tagger import Tagger, symbols
from reviewsense.llm.token_files import grouped

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 48, 24
#: Stretches that are decoded together.
TOGETHER = 256

# A run of name characters can only start a match at its own start or where the
# last match ended; trying each character of a long run would take its square.
EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]")
#: The rest of a run of non-blank characters, read forwards and backwards.
AHEAD, BACK = regex.compile(r"\S*+"), regex.compile(r"(?r)\S*+")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _number(text: str) -> bool:
    return 12 <= len(d := _digits(text)) <= 19 and luhn(d)


def _address(numbers: list[str]) -> bool:
    return len(numbers) == 4 and all(len(n.lstrip("0")) < 4 and int(n) < 256 for n in numbers)


def base_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind's pattern; those that fail its check are dropped."""
    found = []
    if "@" in text:
        found += [("email", *m.span(), True) for m in EMAIL.finditer(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span(), True) for m in IP.finditer(text) if _address(m[0].split("."))]
        found += [("card", *m.span(), True) for m in CARD.finditer(text) if _number(m[0])]
        found += [("phone", *m.span(), True) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged span can be what its tag says."""
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+", text))
    if kind == "ip":
        return _address(re.findall("[0-9]+", text))
    if kind == "card":
        return _number(text)
    return kind == "phone" and 7 <= len(_digits(text)) <= 15 and bool(re.fullmatch(r"[+(]?[0-9][0-9 ()./-]*[0-9]", text)) and len(_digits(text)) < len(text)


def allowed_moves() -> np.ndarray:
    """Tag 0 is outside; kind k starts with tag 2k + 1 and goes on with 2k + 2."""
    allowed = np.ones((2 * len(KINDS) + 1,) * 2, bool)
    for k in range(len(KINDS)):
        allowed[:, 2 * k + 2] = False
        allowed[[2 * k + 1, 2 * k + 2], 2 * k + 2] = True
    return allowed


def training_windows(labelled: list[tuple[str, list[Span]]], seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Windows around clues with their tags.

    Half of the phone numbers are shown without their plus sign or country code, or
    with other signs between the groups, so that the tagger learns more than the patterns.
    """
    rng, xs, ys = np.random.default_rng(seed), [], []
    for text, spans in labelled:
        places = [(s[1], s) for s in spans] + [(m.start(), None) for m in re.finditer(r"[0-9@]+", text)][:8]
        for at, span in places:
            left = max(0, at - int(rng.integers(4, WINDOW - 16)))
            cut, tags = text[left : left + WINDOW * 2], np.zeros(WINDOW * 2, np.int64)
            for kind, start, end, _ in spans:
                a, b = start - left, end - left
                if b > 0 and a < len(tags):
                    tags[max(a, 0) : b] = 2 * KINDS.index(kind) + 2
                    if a >= 0:
                        tags[a] -= 1
            if span and span[0] == "phone" and rng.random() < 0.5:
                a, b = span[1] - left, span[2] - left
                code = rng.choice([r"\+", r"\+[0-9]{1,3}[ .-]?(?=.*[0-9]{3})", "(?!)"], p=[0.35, 0.35, 0.3])
                told = re.sub(f"^{code}", "", cut[a:b])
                told = told.replace("-", str(rng.choice(["-", ".", " ", "/"])))
                cut = cut[:a] + told + cut[b:]
                inner = np.full(len(told), 2 * KINDS.index("phone") + 2)
                inner[:1] -= 1
                tags = np.concatenate([tags[:a], inner, tags[b:]])
            x, y = np.full(WINDOW, 95), np.zeros(WINDOW, np.int64)
            found = symbols(cut)[:WINDOW]
            x[: len(found)], y[: min(WINDOW, len(tags))] = found, tags[:WINDOW]
            y[len(found) :] = 0
            for k in range(len(KINDS)):  # a span that began before the window
                if y[0] == 2 * k + 2:
                    y[0] = 2 * k + 1
            xs.append(x)
            ys.append(y)
    return np.array(xs, np.int64).reshape(-1, WINDOW), np.array(ys, np.int64).reshape(-1, WINDOW)


def train(labelled: list[tuple[str, list[Span]]], steps: int = 300) -> Tagger | None:
    """A tagger fitted on texts with labelled spans; None if there are none."""
    x, y = training_windows(labelled)
    if not y.any():
        return None
    tagger = Tagger.new(2 * len(KINDS) + 1, allowed_moves())
    tagger.fit(x, y, steps)
    return tagger


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of ``text`` around clues: a window's step on either side, and on to
    the end of the run of non-blank characters that this would cut."""
    out: list[tuple[int, int]] = []
    for m in CLUE.finditer(text):
        a, b = max(0, m.start() - STEP), min(len(text), m.start() + STEP)
        last = out[-1][1] if out else 0
        if b > last and not text[b - 1].isspace():
            b = AHEAD.match(text, b).end()
        if a > last and not text[a].isspace():
            a = BACK.match(text, last, a).start()
        if out and a <= last:
            out[-1] = (out[-1][0], max(b, last))
        else:
            out.append((a, b))
    return out


def tagged_spans(tagger: Tagger, parts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end of what the tagger finds in each of ``parts``."""
    out: list[list[tuple[str, int, int]]] = [[] for _ in parts]
    order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
    edge = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    while order:
        room, some = TOGETHER * 2 * WINDOW, []
        while order and (not some or len(parts[order[0]]) * (len(some) + 1) <= room):
            some.append(order.pop(0))
        longest = max(len(parts[i]) for i in some)
        width = STEP * max(2, -(-longest // STEP))
        x = np.full((len(some), width), 95)
        for row, i in enumerate(some):
            x[row, : len(parts[i])] = symbols(parts[i])
        emit, weight = np.zeros((len(some), width, len(tagger.allowed)), np.float32), np.zeros((width, 1), np.float32)
        windows = sliding_window_view(x, WINDOW, axis=1)[:, ::STEP]
        step = max(1, 2 * TOGETHER // len(some))
        for first in range(0, windows.shape[1], step):
            part = windows[:, first : first + step]
            found = tagger.scores(part.reshape(-1, WINDOW)).reshape(*part.shape, -1) * edge
            for k in range(part.shape[1]):
                at = (first + k) * STEP
                emit[:, at : at + WINDOW] += found[:, k]
                weight[at : at + WINDOW] += edge
        for i, tags in zip(some, tagger.decode(emit / weight, np.array([len(parts[i]) for i in some]))):
            for start in np.flatnonzero(tags % 2 == 1).tolist():
                end = start + 1
                while end < len(tags) and tags[end] == tags[start] + 1:
                    end += 1
                out[i].append((KINDS[(tags[start] - 1) // 2], start, end))
    return out


def personal_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    """Base spans of each text and the tagger's spans that touch none of them."""
    found = [base_spans(t) for t in texts]
    if tagger:
        places = [(i, a, b) for i, t in enumerate(texts) for a, b in stretches(t)]
        for (i, a, b), spans in zip(places, tagged_spans(tagger, [texts[i][a:b] for i, a, b in places])):
            for kind, start, end in spans:
                start, end = start + a, end + a
                free = all(end <= s[1] or s[2] <= start for s in found[i])
                if free and plausible(kind, texts[i][start:end]):
                    found[i].append((kind, start, end, False))
    return [sorted(f, key=lambda s: (s[1], KINDS.index(s[0]))) for f in found]


def training_texts(docs: DataFrame, most: int) -> list[str]:
    """At most ``most`` different texts with digits or ``@``, chosen by hash.

    They are dealt in turn from the texts that hold each kind of base span and
    from those that hold none, so rare kinds are learnt as well as common ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in grouped(batch):
                held = [sorted({s[0] for s in base_spans(t)}) or ["none"] for t in some.column(1).to_pylist()]
                hashes = np.repeat(some.column(0).to_numpy(), [len(h) for h in held])
                yield pa.record_batch([pa.array(hashes), pa.array([k for h in held for k in h])], ["hash", "kind"])

    clues = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("hash"), "text")
    held = settle(clues.mapInArrow(run, "hash long, kind string").distinct(), "personal-data-kinds")
    lists = [[r["hash"] for r in held.where(F.col("kind") == k).orderBy("hash").limit(most).collect()] for k in (*KINDS, "none")]
    dealt = dict.fromkeys(h for turn in zip_longest(*lists) for h in turn if h is not None)
    chosen = clues.where(F.col("hash").isin(list(dealt)[:most])).distinct()
    return [r["text"] for r in sorted(chosen.collect())]


def personal_data(docs: DataFrame, train_texts: int = 400) -> DataFrame:
    """``doc_id, spans`` of every document.

    The tagger is trained on at most ``train_texts`` different texts, labelled
    by the patterns; if these find nothing in the whole table, only they are
    used. Null texts count as empty; each row gives one row.
    """
    tagger = train([(t, base_spans(t)) for t in training_texts(docs, train_texts)])
    return find_spans(docs, lambda: lambda texts: personal_spans(texts, tagger))
