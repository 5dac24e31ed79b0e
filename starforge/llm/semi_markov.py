"""A semi-Markov conditional random field over spans of personal data.

Whole spans are scored, not single tokens, so a feature can be the number of
digits of a span or whether they pass a check sum. The word before a span and
numbers that go on beside it count too: four groups of four digits are a card
number after "card", and part of a table between other numbers. A text is read
as a chain of steps: one token that is nothing, or one span of up to ``LONGEST``
tokens with a type. Training makes the marked reading likely among all
readings; decoding finds the best reading, which settles borders and types
together.
"""

from __future__ import annotations

import math
import random
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

KINDS = ("email", "ip", "card", "phone")
#: Bounds of a span, in tokens and in characters.
LONGEST, WIDEST = 24, 320
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|.", re.S)
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().+-]*")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+")
_SIGN = re.compile(r"@|\(at\)|\[at\]")
_WORD_BEFORE = re.compile(r"([A-Za-z]+)[^A-Za-z0-9]*$")
_NUMBER_BEFORE, _NUMBER_AFTER = re.compile(r"[0-9][ ().+-]+$"), re.compile(r"[ ().+-]+[0-9]")


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def features(span: str) -> list[str]:
    """What a span looks like as a whole; nothing for spans that can be no entity."""
    if "@" in span or "at" in span:
        if _ADDRESS.fullmatch(span):
            ending = len(re.split("[^A-Za-z0-9]+", span)[-1])
            return ["address", f"ending:{min(ending, 5)}", "spelled" if " " in span or "(" in span or "[" in span else "plain"]
        return []
    if not _NUMBER.fullmatch(span) or not span[-1].isdigit():
        return []
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    if not 4 <= len(digits) <= 19:
        return []
    marks = "".join(sorted(set(re.sub("[0-9]", "", span))))
    shape = "-".join(str(len(g)) for g in groups) if len(groups) > 1 else "one"
    out = [f"digits:{len(digits)}", f"marks:{marks}", f"shape:{shape if len(groups) < 6 else 'many'}"]
    out.append(f"form:{marks}:{shape}:{len(digits)}")
    if span[0] == "+":
        out.append(f"plus:{8 <= len(digits) <= 15}")
    if len(digits) >= 13:
        out.append(f"luhn:{luhn(digits)}")
    if marks == "." and len(groups) == 4:
        out.append(f"octets:{all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return out


def surroundings(text: str, start: int, end: int) -> list[str]:
    """The word before a span, and the sides on which numbers go on."""
    before = text[max(0, start - 20) : start]
    word = _WORD_BEFORE.search(before)
    sides = ("left " if _NUMBER_BEFORE.search(before[-4:]) else "") + ("right" if _NUMBER_AFTER.match(text[end : end + 4]) else "")
    return [f"after:{word[1].lower() if word else ''}", f"numbers:{sides}"]


def lattice(text: str, left: int = 0, right: int | None = None) -> Iterator[list[tuple[int, int, int, list[str]]]]:
    """For each token from ``left`` to ``right`` the spans that may start there, as (tokens, start, end, features).

    Only the next ``LONGEST`` tokens are held, whatever the length of the text.
    """
    right = len(text) if right is None else right
    coming = _TOKEN.finditer(text, left, right)
    window = deque(islice(coming, LONGEST))
    sign = -1
    while window:
        start = window[0].start()
        if sign < start:
            found = _SIGN.search(text, start, right)
            sign = found.start() if found else right
        opens = (text[start].isalnum() or text[start] in "+(") and not (start and text[start - 1].isalnum())
        yield list(_spans_from(text, window, sign < window[-1].end())) if opens else []
        window.popleft()
        window.extend(islice(coming, 1))


def _spans_from(text: str, window: deque[re.Match[str]], address: bool) -> Iterator[tuple[int, int, int, list[str]]]:
    """Spans from the first token of ``window``; ``address`` tells whether an at sign is in reach."""
    start, digits, number = window[0].start(), 0, True
    for size, token in enumerate(window, 1):
        end, first = token.end(), token[0][0]
        digits += end - token.start() if "0" <= first <= "9" else 0
        number = number and digits < 20 and ("0" <= first <= "9" or first in " ().+-")
        if end - start > WIDEST or not (number or address):
            return
        if first.isalnum() and not (end < len(text) and text[end].isalnum()) and (found := features(text[start:end])):
            yield size, start, end, found + surroundings(text, start, end)


class SpanModel:
    """Weights by (kind, feature)."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None) -> None:
        self.weights = weights if weights is not None else {}

    def score(self, kind: str, found: list[str]) -> float:
        return self.weights.get((kind, "any"), 0.0) + sum(self.weights.get((kind, f), 0.0) for f in found)

    def decode(self, text: str, left: int = 0, right: int | None = None) -> list[tuple[str, int, int]]:
        """The spans of the best reading from ``left`` to ``right``, as (kind, start, end).

        Holds a reading for each of the next ``LONGEST`` tokens; readings share the spans they begin with.
        """
        never = (-math.inf, None)
        ahead = deque([(0.0, None)] + [never] * LONGEST)
        for spans in lattice(text, left, right):
            score, chosen = ahead.popleft()
            ahead.append(never)
            if score >= ahead[0][0]:
                ahead[0] = score, chosen
            for size, start, end, found in spans:
                value, kind = max((self.score(k, found), k) for k in KINDS)
                if value > 0 and score + value > ahead[size - 1][0]:
                    ahead[size - 1] = score + value, ((kind, start, end), chosen)
        out, chosen = [], ahead[0][1]
        while chosen:
            span, chosen = chosen
            out.append(span)
        return out[::-1]

    def learn(self, text: str, marked: set[tuple[str, int, int]], rate: float) -> None:
        """One step up the likelihood of the marked reading, by the forward-backward sums over all readings."""
        steps = list(lattice(text))
        size = len(steps)
        edges = [(i, i + n, k, self.score(k, found), found, (k, start, end) in marked) for i, spans in enumerate(steps) for n, start, end, found in spans for k in KINDS]
        into: dict[int, list] = {}
        out_of: dict[int, list] = {}
        for edge in edges:
            into.setdefault(edge[1], []).append(edge)
            out_of.setdefault(edge[0], []).append(edge)

        def add(values: list[float]) -> float:
            top = max(values)
            return top + math.log(sum(math.exp(v - top) for v in values))

        ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
        for j in range(1, size + 1):
            ahead[j] = add([ahead[j - 1], *(ahead[e[0]] + e[3] for e in into.get(j, ()))])
        for i in range(size - 1, -1, -1):
            behind[i] = add([behind[i + 1], *(behind[e[1]] + e[3] for e in out_of.get(i, ()))])
        for i, j, kind, value, found, gold in edges:
            step = rate * (gold - math.exp(min(0.0, ahead[i] + value + behind[j] - ahead[size])))
            if abs(step) > 1e-6:
                for f in ("any", *found):
                    self.weights[kind, f] = self.weights.get((kind, f), 0.0) + step


def _examples(count: int, seed: int) -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Made-up lines: entities in the notations people use, and numbers that look like them but are none."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))

    def card() -> str:
        body = draw.choice("3456") + digits(14)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def in_fours(number: str, mark: str) -> str:
        return mark.join(number[i : i + 4] for i in range(0, len(number), 4))

    def address(at: str, dot: str) -> str:
        return f"{draw.choice(['ann', 'j.doe', 'sales', 'info'])}{digits(2)}{at}{draw.choice(['mail', 'web', 'post'])}{digits(1)}{dot}example{dot}{draw.choice(['com', 'org'])}"

    octet = lambda: str(draw.randrange(256))
    # Words that people put before each kind, and before numbers that are none.
    cues = {
        "email": ["mail", "email", "contact", "write"], "ip": ["host", "server", "ip", "ping"], "card": ["card", "visa", "pay", "charge"],
        "phone": ["call", "phone", "tel", "fax", "mobile"], "": ["order", "invoice", "page", "total", "number", "version", "values", "id"],
    }
    table = lambda low, high: " ".join(digits(draw.randrange(low, high)) for _ in range(draw.randrange(5, 16)))
    makers = [
        lambda: ("email", address("@", ".")), lambda: ("email", address(" (at) ", " (dot) ")), lambda: ("email", address(" [at] ", " [dot] ")),
        lambda: ("ip", ".".join(octet() for _ in range(4))), lambda: ("card", card()), lambda: ("card", in_fours(card(), draw.choice(" -."))),
        lambda: ("phone", f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}"), lambda: ("phone", f"({digits(3)}) {digits(3)}-{digits(4)}"),
        lambda: ("phone", f"+{digits(2)} {digits(3)} {digits(3)} {digits(3)}"), lambda: ("phone", f"+{digits(11)}"),
        lambda: ("phone", draw.choice("-. ").join([digits(3), digits(3), digits(4)])),
        lambda: ("", f"20{digits(2)}-0{digits(1)}-1{digits(1)}"), lambda: ("", f"{digits(draw.randrange(4, 20))}7"), lambda: ("", f"{digits(2)}.{digits(2)}.20{digits(2)}"),
        lambda: ("", ".".join(digits(2) for _ in range(3))), lambda: ("", f"{digits(3)}.{digits(4)}.{digits(2)}.{digits(3)}"), lambda: ("", f"{digits(4)} {digits(4)}"),
        lambda: ("", f"{digits(3)}-{digits(4)}"), lambda: ("", " ".join(digits(draw.randrange(1, 5)) for _ in range(draw.randrange(2, 7)))),
        lambda: ("", table(4, 5)), lambda: ("", table(1, 7)), lambda: ("", table(3, 5)),
    ]
    out = []
    for _ in range(count):
        line, marked = "", set()
        for _ in range(draw.randrange(1, 4)):
            kind, text = draw.choice(makers)()
            words = [draw.choice(["the", "from", "of", "is", "and", "at"]) for _ in range(draw.randrange(1, 4))]
            if draw.random() < 0.6:
                words.append(draw.choice(cues[kind]))
            line += " ".join(words) + draw.choice([" ", " ", ": "])
            if not kind and 16 <= len(text) <= 19 and text.isdigit() and luhn(text):
                text = text[:9]
            if kind:
                marked.add((kind, len(line), len(line) + len(text)))
            line += text
            # Lists of the same kind, and numbers given twice.
            if kind in ("card", "phone") and " " not in text and draw.random() < 0.3:
                marked.add((kind, len(line) + 1, len(line) + 1 + len(text)))
                line += " " + text
            line += draw.choice([" ", ", ", ". "])
        out.append((line, marked))
    return out


@lru_cache(maxsize=2)
def trained_model(count: int = 1200, epochs: int = 4, seed: int = 11) -> SpanModel:
    """The model trained on ``count`` made-up lines; the same arguments give the same weights."""
    model, lines = SpanModel(), _examples(count, seed)
    for epoch in range(epochs):
        for text, marked in lines:
            model.learn(text, marked, 0.5 / (1 + epoch))
    return model
