"""Which elements and attributes received rows really use.

No layout is applied, so the profile also shows content that the layouts lack.
Each task counts the paths of a batch of rows and hands on one row per path and
one per different value; Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_library

_COUNTS = "path string, rows_with_path long, occurrences long, max_per_row long, filled long, value string"
XML_SPACE = " \t\r\n"


def path_values(text: str) -> list[tuple[str, str]] | None:
    """(path, own text) of every element and attribute below the row element; None when not well-formed."""
    found: list[tuple[str, str]] = []
    open_elements: list[tuple[str, list[str]]] = []

    def begin(name: str, attributes: dict[str, str]) -> None:
        path = ""
        if open_elements:
            above = open_elements[-1][0]
            path = (above + "." if above else "") + name.rpartition(":")[2]
        open_elements.append((path, []))
        for attribute, value in attributes.items():
            if attribute != "xmlns" and not attribute.startswith("xmlns:"):
                found.append(((path + "." if path else "") + "_" + attribute.rpartition(":")[2], value.strip(XML_SPACE)))

    def end(_: str) -> None:
        path, pieces = open_elements.pop()
        if path:
            found.append((path, "".join(pieces).strip(XML_SPACE)))

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = begin, end
    parser.CharacterDataHandler = lambda piece: open_elements[-1][1].append(piece)
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return found


class _Path:
    """The counts of a path over a batch of rows, and the paths right below it by the parser's names."""

    __slots__ = ("name", "elements", "attributes", "row", "in_row", "rows", "occurrences", "most", "filled", "values")

    def __init__(self, name: str):
        self.name = name
        self.elements: dict[str, _Path] = {}
        self.attributes: dict[str, _Path] = {}
        self.row = -1
        self.in_row = self.rows = self.occurrences = self.most = self.filled = 0
        self.values: set[str] = set()

    def add(self, row: int, value: str) -> None:
        if self.row != row:
            self.row, self.in_row = row, 0
            self.rows += 1
        self.in_row += 1
        self.occurrences += 1
        if self.in_row > self.most:
            self.most = self.in_row
        if value:
            self.filled += 1
            self.values.add(value)


def _add_row(text: str, row: int, paths: dict[str, _Path]) -> None:
    """Count the paths of a row; ``paths`` has them by name, and the row element as an empty name."""
    try:
        root = ElementTree.XML(text)
    except ElementTree.ParseError:
        # Not well-formed, or with prefixes that only the rest of its file declares.
        for name, value in path_values(text) or ():
            paths.setdefault(name, _Path(name)).add(row, value)
        return

    def below(path: _Path, name: str) -> _Path:
        name = f"{path.name}.{name}" if path.name else name
        return paths.setdefault(name, _Path(name))

    open_elements = [(root, paths.setdefault("", _Path("")))]
    while open_elements:
        element, path = open_elements.pop()
        for attribute, value in element.items():
            if (found := path.attributes.get(attribute)) is None:
                found = path.attributes[attribute] = below(path, "_" + attribute.rpartition("}")[2])
            found.add(row, value.strip(XML_SPACE))
        own_text = element.text or ""
        for inner in element:
            if (found := path.elements.get(inner.tag)) is None:
                found = path.elements[inner.tag] = below(path, inner.tag.rpartition("}")[2])
            open_elements.append((inner, found))
            if inner.tail:
                own_text += inner.tail
        if path.name:
            path.add(row, own_text.strip(XML_SPACE))


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths: dict[str, _Path] = {}
        for row, text in enumerate(batch.column(0).to_pylist()):
            if text is not None:
                _add_row(text, row, paths)
        used = [p for p in paths.values() if p.rows]
        counts = [(p.name, p.rows, p.occurrences, p.most, p.filled, None) for p in used]
        counts += [(p.name, 0, 0, 0, 0, value) for p in used for value in p.values]
        if counts:
            names = ["path", "rows_with_path", "occurrences", "max_per_row", "filled", "value"]
            types = [pa.string(), *[pa.int64()] * 4, pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*counts, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def path_profile(rows: DataFrame, text_col: str) -> DataFrame:
    """One row per path: rows that have it, occurrences, most in one row, filled ones, different values.

    Rows that are not well-formed are left out.  ``distinct_values`` is an estimate
    with a standard error of 2 %.
    """
    ship_library(rows.sparkSession)
    counts = rows.select(text_col).mapInArrow(_batch_counts, _COUNTS)
    return counts.groupBy("path").agg(
        F.sum("rows_with_path").alias("rows_with_path"),
        F.sum("occurrences").alias("occurrences"),
        F.max("max_per_row").alias("max_per_row"),
        F.sum("filled").alias("filled"),
        F.approx_count_distinct("value", 0.02).alias("distinct_values"),
    )
