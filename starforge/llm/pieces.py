"""SentencePiece vocabularies with byte fallback: exact encoding by path search, and decoding.

A merge vocabulary gives a text exactly one encoding, and that is the one
sequence of pieces in which every two neighbours stay apart when merged alone.
So encoding is a search for the best path through the pieces that match the
text, where a step scores 0 if the neighbours stay apart and minus infinity if
not. Unlike merging from the start, a path can be cut anywhere: what matters at
a cut is only which piece lies across it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np

SPACE = "▁"
#: A place where a path is cut: how far the piece across it reaches back and ahead. Between words there is none.
Cut = tuple[int, int]
CLEAN: Cut = (0, 0)
_CACHED = 150_000


class Vocabulary:
    """Pieces with their merge scores; sent to tasks without its caches."""

    def __init__(self, pieces: list[str], scores: list[float], special: Iterable[int] = (), byte_ids: Iterable[int] = ()) -> None:
        self.pieces, self.byte_ids = pieces, list(byte_ids)
        left_out = {*special, *self.byte_ids}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in left_out}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.starts = {p[:n] for p in self.ids for n in range(2, len(p) + 1)}
        self.longest = max(map(len, self.ids), default=1)
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that span words are not supported")
        self._clear()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], [i for i in every if model.is_control(i) or model.is_unknown(i)], [i for i in every if model.is_byte(i)])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._clear()

    def _clear(self) -> None:
        self._apart: dict[tuple[str, str], bool] = {}
        self._encoded: dict[str, bytes] = {}
        # Where no piece joins letters to other signs, or holds a line break, words end there too, and more of them repeat.
        letters = r"[^\W\d_¹²³]"
        mixed = re.compile(f"{letters}(?!{letters})[^{SPACE}]|(?!{letters})[^{SPACE}]{letters}")
        runs = f"[^{SPACE}\n]+" if any(mixed.search(p) for p in self.ids) else f"(?:{letters}+|(?:(?!{letters})[^{SPACE}\n])+)"
        self._words = re.compile(f"{SPACE}*{runs}|{SPACE}+|\n" if not any("\n" in p for p in self.ids) else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._texts = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self._texts[i] = bytes([value])

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters ends in just these pieces."""
        known = self._apart.get((left, right))
        if known is None:
            parts = list(left + right)
            while len(parts) > 1:
                score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if score == -np.inf:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            if len(self._apart) > 2 * _CACHED:
                self._apart.clear()
            known = self._apart[left, right] = parts == [left, right]
        return known

    def walk(self, text: str, at: int, before: str | None, stop: int) -> dict[int, int]:
        """The path's steps from ``at`` (after the piece ``before``) to every place up to ``stop``: end -> start."""
        steps: dict[int, int] = {}
        last: dict[int, str | None] = {at: before}
        for end in range(at + 1, stop + 1):
            for start in range(max(at, end - self.longest), end):
                if start in last:
                    piece = text[start:end]
                    if (piece in self.ids or end - start == 1) and (last[start] is None or self.apart(last[start], piece)):
                        steps[end], last[end] = start, piece
                        break
        return steps

    def path(self, text: str) -> list[str]:
        """The pieces of a whole word, searched from the left, longest pieces first.

        Only one path leads to any place, so a place once left behind is never
        tried again.
        """
        ids, starts, size = self.ids, self.starts, len(text)
        at, before, stack, dead = 0, None, [], set()
        ends = None
        while at < size:
            if ends is None:
                end = at + 1
                ends = [end]
                while end < size and text[at : end + 1] in starts:
                    end += 1
                    if text[at:end] in ids:
                        ends.append(end)
            while ends:
                end = ends.pop()
                piece = text[at:end]
                if end not in dead and (before is None or self.apart(before, piece)):
                    stack.append((at, before, ends, piece))
                    at, before, ends = end, piece, None
                    break
            else:
                dead.add(at)
                at, before, ends, _ = stack.pop()
        return [s[3] for s in stack]

    def _ids(self, text: str, steps: dict[int, int], at: int, end: int) -> list[int]:
        found: list[int] = []
        while end > at:
            start = steps[end]
            piece = text[start:end]
            found += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()[::-1]]
            end = start
        return found[::-1]

    def encode_marked(self, text: str) -> bytes:
        """Ids of a text whose spaces are marked, as 32-bit integers."""
        known, out = self._encoded, []
        for word in self._words.findall(text):
            ids = known.get(word)
            if ids is None:
                found: list[int] = []
                for piece in self.path(word):
                    found += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
                ids = array("i", found).tobytes()
                if len(known) > _CACHED:
                    known.clear()
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode_marked(mark(text)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become replacement characters."""
        return b"".join(map(self._texts.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")

    def _between(self, text: str, at: int) -> bool:
        return at in (0, len(text)) or (text[at] == SPACE and text[at - 1] != SPACE)

    def _across(self, text: str, cut: int) -> list[Cut]:
        if self._between(text, cut):
            return [CLEAN]
        reach = self.longest
        spans = ((s, e) for s in range(max(0, cut - reach), cut) for e in range(cut, min(len(text), s + reach) + 1))
        return [(cut - s, e - cut) for s, e in spans if e - s == 1 or text[s:e] in self.ids]

    def _heads(self, text: str, a: int, b: int) -> tuple[int | None, int]:
        """The first and the last place between words from ``a`` to ``b``."""
        places = [p for p in range(a, b + 1) if self._between(text, p)]
        return (places[0], places[-1]) if places else (None, -1)

    def transfer(self, text: str, a: int, b: int) -> dict[Cut, dict[Cut, float]]:
        """Best scores from each piece across ``a`` to each piece across ``b``: 0 where a path exists.

        ``text`` needs as much context around the part as the longest piece.
        All paths meet between words, so only the first and last word of a part
        have more than one.
        """
        first, last = self._heads(text, a, b)
        leaves = self._leaving(text, last, None, b) if first is not None else []
        table = {}
        for entry in self._across(text, a):
            at, before = a + entry[1], text[a - entry[0] : a + entry[1]] or None
            if first is None:
                found = self._leaving(text, at, before, b)
            else:
                found = leaves if at == first or first in self.walk(text, at, before, first) else []
            if found:
                table[entry] = dict.fromkeys(found, 0.0)
        return table

    def _leaving(self, text: str, at: int, before: str | None, b: int) -> list[Cut]:
        if self._between(text, b):
            return [CLEAN] if at == b or b in self.walk(text, at, before, b) else []
        steps = self.walk(text, at, before, b)
        ends = {at: before} | {end: text[start:end] for end, start in steps.items()}
        found = []
        for back, ahead in self._across(text, b):
            start = b - back
            if start in ends and (ends[start] is None or self.apart(ends[start], text[start : b + ahead])):
                found.append((back, ahead))
        return found

    def trace(self, text: str, a: int, b: int, entry: Cut, leave: Cut) -> bytes:
        """Ids of the pieces after the one across ``a`` up to the one across ``b``."""
        at, before, start = a + entry[1], text[a - entry[0] : a + entry[1]] or None, b - leave[0]
        first, last = self._heads(text, at, start)
        out = []
        if first is not None:
            out += self._ids(text, self.walk(text, at, before, first), at, first)
            middle = self.encode_marked(text[first:last])
            at, before = last, None
        else:
            middle = b""
        tail = self._ids(text, self.walk(text, at, before, start), at, start)
        if leave != CLEAN:
            tail += self._ids(text, {b + leave[1]: start}, start, b + leave[1])
        return np.array(out, np.int32).tobytes() + middle + np.array(tail, np.int32).tobytes()


def mark(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def product(a: dict[Cut, dict[Cut, float]], b: dict[Cut, dict[Cut, float]]) -> dict[Cut, dict[Cut, float]]:
    """The max-plus product of two neighbouring parts' tables: the table of both parts as one."""
    out = {}
    for entry, middle in a.items():
        row: dict[Cut, float] = {}
        for cut, score in middle.items():
            for leave, step in b.get(cut, {}).items():
                row[leave] = max(row.get(leave, -np.inf), score + step)
        if row:
            out[entry] = row
    return out


def combine(tables: list[dict[Cut, dict[Cut, float]]]) -> list[tuple[Cut, Cut]]:
    """The cuts that the best path through all parts takes at each part's ends.

    Products of neighbours, then of neighbouring products, lead up to one table
    of the whole text. On the way down each product gives the best cut between
    its two halves.
    """
    levels = [tables]
    while len(levels[-1]) > 1:
        pairs = (levels[-1][i : i + 2] for i in range(0, len(levels[-1]), 2))
        levels.append([product(*pair) if len(pair) > 1 else pair[0] for pair in pairs])
    cuts = [(CLEAN, CLEAN)] if tables else []
    for level in levels[-2::-1]:
        finer = []
        for i, (entry, leave) in enumerate(cuts):
            if 2 * i + 1 == len(level):
                finer.append((entry, leave))
                continue
            a, b = level[2 * i : 2 * i + 2]
            middle = max((score + b[cut][leave], cut) for cut, score in a[entry].items() if leave in b.get(cut, {}))[1]
            finer += [(entry, middle), (middle, leave)]
        cuts = finer
    return cuts
