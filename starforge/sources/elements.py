"""Attributes and texts of chosen XML elements, read from records held as text.

Each record goes through a strict XML parser once, in Arrow batches. A map
names what to read: ``{column: (tag, attribute)}``, or ``(tag, None)`` for the
element's text. The first element with that tag counts, however deep it lies.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Fields = Mapping[str, tuple[str, str | None]]


def read_elements(xml: Column, fields: Fields, absent: str | None = "") -> Column:
    """A struct of texts named as in ``fields``, NULL where ``xml`` is null or not well formed.

    A field is NULL when the record has no such element, ``absent`` when the
    element lacks the attribute and ``''`` when it has no text. Texts are as
    written, entities decoded.
    """
    wanted = dict(fields)

    def read(text: str | None) -> dict[str, str | None] | None:
        from xml.parsers.expat import ExpatError, ParserCreate

        if text is None:
            return None
        tags = {tag for tag, _ in wanted.values()}
        attributes: dict[str, dict[str, str]] = {}
        texts: dict[str, list[str]] = {}
        open_now: list[tuple[str, bool]] = []

        def start(tag: str, found: dict[str, str]) -> None:
            first = tag in tags and tag not in attributes
            if first:
                attributes[tag], texts[tag] = found, []
            open_now.append((tag, first))

        def data(part: str) -> None:
            for tag, first in open_now:
                if first:
                    texts[tag].append(part)

        parser = ParserCreate()
        parser.StartElementHandler, parser.CharacterDataHandler = start, data
        parser.EndElementHandler = lambda tag: open_now.pop()
        try:
            parser.Parse(text, True)
        except ExpatError:
            return None
        return {
            name: None if tag not in attributes else "".join(texts[tag]) if attribute is None else attributes[tag].get(attribute, absent)
            for name, (tag, attribute) in wanted.items()
        }

    # One array per record tells a malformed one (NULL) from one without the elements.
    @F.pandas_udf("array<string>")
    def values(column: pd.Series) -> pd.Series:
        return column.map(lambda text: None if (row := read(text)) is None else list(row.values()))

    found = F.transform(F.array(values(xml)), lambda v: F.when(v.isNotNull(), F.struct(*[F.get(v, i).alias(name) for i, name in enumerate(wanted)])))
    return F.get(found, F.lit(0))
