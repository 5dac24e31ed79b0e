"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the usual notations. A semi-Markov random field reads the
surroundings of every digit and ``@`` and adds what is written otherwise, such
as a phone number without its country code.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.semi_markov import KINDS, SpanModel, luhn, trained_model
from starforge.llm.texts import slices

Span = tuple[str, int, int]

# Possessive parts and the look-behind keep long runs of digits linear; they match what plain greedy parts would.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CLUE = re.compile(r"[0-9]+|@|[(\[]at[)\]]")
_MARGIN = 48


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``, from the left; read backwards from the sign, so long words cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual notations by kind and start; kinds may overlap."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    cards = ((m, re.sub("[ -]", "", m[0])) for m in _CARD.finditer(text))
    found += [("card", *m.span()) for m, digits in cards if 16 <= len(digits) <= 19 and luhn(digits)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _surroundings(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text that lie near a digit or an at sign, from the left and apart from each other."""
    left = right = 0
    for clue in _CLUE.finditer(text):
        if clue.start() - _MARGIN > right:
            if right:
                yield left, right
            left = max(0, clue.start() - _MARGIN)
        right = min(len(text), clue.end() + _MARGIN)
    if right:
        yield left, right


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those with the spans that the model adds clear of them."""
    if not _CLUE.search(text):
        return [], []
    base = pattern_spans(text)
    # Pattern spans stay as they are: the model reads what lies between them.
    taken = deque(sorted((start, end) for _, start, end in base))
    added = []
    for left, right in _surroundings(text):
        while left < right:
            while taken and taken[0][1] <= left:
                taken.popleft()
            a, b = taken[0] if taken and taken[0][0] < right else (right, right)
            if a - left > 3 and _CLUE.search(text, left, a):
                added += model.decode(text, left, a)
            left = max(left, b)
    rank = {kind: i for i, kind in enumerate(KINDS)}
    return base, sorted({*base, *added}, key=lambda s: (rank[s[0]], s[1], s[2]))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, base, spans`` for each row: pattern spans and all spans, as arrays of (kind, start, end).

    Positions are code points, ends exclusive; spans go by kind, then start. A
    null text counts as empty. Columns not named are ignored.
    """
    model = trained_model()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        pack = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        for part in slices(batches, "text"):
            found = [all_spans(t or "", model) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), *(pa.array([pack(f[i]) for f in found], span) for i in (0, 1))], ["key", "base", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    span = "array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(find, f"key {rows.schema['key'].dataType.simpleString()}, base {span}, spans {span}").withColumnRenamed("key", key)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    out, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, -end)
    return "".join(out) + text[done:]


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, with personal data in ``text`` replaced; null stays null."""
    model = trained_model()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            old = part.column(text)
            new = pa.array([t and redact(t, all_spans(t, model)[1]) for t in old.to_pylist()], old.type)
            yield part.set_column(part.schema.get_field_index(text), text, new)

    return docs.mapInArrow(clean, docs.schema)
