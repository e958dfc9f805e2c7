"""Find credentials in texts, linking parts that are weak evidence alone."""

from __future__ import annotations

import re
from bisect import bisect

import numpy as np
from pyspark.sql import DataFrame

from reviewsense.llm.spans import Span, find_spans

KINDS = ("assign", "access", "hex")
#: Kinds that only count beside a complementary part.
WEAK_KINDS = ("identifier", "secret", "endpoint")

ASSIGN = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Every access id, long hex number and weak secret lies in such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(
    r"""(?:(?i:user(?:_?name|_?id)?|login|account|client_?id|access_?key(?:_?id)?))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""", re.ASCII
)
URL = re.compile(r"[a-z][a-z0-9+.-]{1,19}://[^\s\"'<>]{4,}")
#: A whole run of host characters before a port; the host is its end.
PORT = re.compile(r"(?<![a-z0-9.-])[a-z0-9.-]++(?=(:[0-9]{2,5})\b)")
HOST = re.compile(r"\b[a-z0-9-]++(?:\.[a-z0-9-]++)+:")


def base_spans(text: str) -> list[Span]:
    """Leftmost spans of the three base kinds; too short ones are dropped."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), True) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    for run in LONG_RUN.finditer(text):
        if "AKIA" in run[0]:
            found += [("access", m.start(), m.end(), True) for m in ACCESS.finditer(text, *run.span()) if len(m[0]) >= 20]
        found += [("hex", m.start(), m.end(), True) for m in HEX.finditer(text, *run.span())]
    return found


def endpoints(text: str) -> list[tuple[int, int]]:
    """URLs, and hosts with a port outside them, in time that grows with the text."""
    found = [m.span() for m in URL.finditer(text)]
    starts, ends, last = [a for a, _ in found], [0, *(b for _, b in found)], 0
    for m in PORT.finditer(text):
        # a host has no two dots in a row, so it starts after the last such pair
        pair = text.rfind("..", *m.span())
        host = HOST.search(text, max(last, m.start(), pair + 2 if pair >= 0 else 0), m.end() + 1)
        if host and ends[bisect(starts, host.start())] <= host.start():
            last = m.end(1)
            found.append((host.start(), last))
    return found


def weak_spans(text: str) -> list[Span]:
    """Parts of credentials that also occur in harmless text."""
    found = []
    for m in LONG_RUN.finditer(text):
        kinds = sum(bool(re.search(c, m[0])) for c in ("[0-9]", "[A-Z]", "[a-z]"))
        if kinds == 3 and len(set(m[0])) >= 12:
            found.append(("secret", m.start(), m.end(), False))
    if ":" in text or "=" in text:
        found += [("identifier", m.start(1), m.end(1), False) for m in IDENTIFIER.finditer(text)]
    if ":" in text:
        found += [("endpoint", *span, False) for span in endpoints(text)]
    return found


def linked(weak: list[Span], strong: list[Span], scopes: np.ndarray, reach: int) -> list[Span]:
    """The weak spans that have a complementary part in reach.

    Two parts complement each other if one is a secret and the other is none,
    they lie in one scope (``scopes``: where scopes begin) and at most ``reach``
    characters apart. Starts and ends are searched in order, so each span is
    joined to its nearest partners only.
    """
    free = [w for w in weak if not any(s[1] < w[2] and w[1] < s[2] for s in strong)]
    sides: dict[bool, list[tuple[int, int]]] = {True: [], False: []}
    for kind, start, end, _ in [*free, *strong]:
        sides[kind in ("secret", "assign", "hex")].append((start, end))
    starts = {k: np.array(sorted(s for s, _ in v), np.int64) for k, v in sides.items()}
    ends = {k: np.array(sorted(e for _, e in v), np.int64) for k, v in sides.items()}
    out = []
    for span in free:
        _, start, end, _ = span
        other = span[0] != "secret"
        scope = int(np.searchsorted(scopes, start, side="right"))
        low = max(start - reach, int(scopes[scope - 1]) if scope else 0)
        high = min(end + reach, int(scopes[scope]) if scope < len(scopes) else end + reach)
        after = np.searchsorted(starts[other], high) > np.searchsorted(starts[other], end)
        before = np.searchsorted(ends[other], start, side="right") > np.searchsorted(ends[other], low, side="right")
        if after or before:
            out.append(span)
    return out


def text_secrets(text: str, reach: int = 300) -> list[Span]:
    """Base spans and linked weak ones, by start. Scopes end at blank lines."""
    strong = base_spans(text)
    weak = weak_spans(text)
    if weak:
        scopes = np.array([m.end() for m in re.finditer(r"\n[\t ]*\n", text)], np.int64)
        strong += linked(weak, strong, scopes, reach)
    order = (*KINDS, *WEAK_KINDS)
    return sorted(strong, key=lambda s: (s[1], order.index(s[0])))


def secret_spans(docs: DataFrame, reach: int = 300) -> DataFrame:
    """``doc_id, spans`` of every document, weak parts only where linked.

    Null texts count as empty; each row gives one row.
    """
    return find_spans(docs, lambda: lambda texts: [text_secrets(t, reach) for t in texts])
