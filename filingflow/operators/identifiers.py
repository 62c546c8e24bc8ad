"""LEIs and ISINs that fail their own check digits.

A schema's pattern accepts any code of the right form; only the check digits show a typing
error.  Each task hands on the invalid codes alone, so little is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_library
from ..sources.leaves import XML_SPACE, leaf_values

LEI_ELEMENTS = {"LEI", "ExctgPty", "SubmitgPty", "TrnsmttgBuyr", "TrnsmttgSellr"}
# An instrument's Id is an ISIN directly below these elements.
INSTRUMENTS = {"FinInstrm", "FinInstrmGnlAttrbts"}

_LEI = re.compile(r"[A-Z0-9]{18}[0-9]{2}")
_ISIN = re.compile(r"[A-Z]{2}[A-Z0-9]{9}[0-9]")
_CODE_ELEMENTS = LEI_ELEMENTS | {"ISIN", "Id"}
_LETTERS = {ord(c): str(int(c, 36)) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_DOUBLED = {str(d): sum(divmod(2 * d, 10)) for d in range(10)}


def _digits(code: str) -> str:
    """The code with A to Z written as 10 to 35."""
    return code.translate(_LETTERS)


def valid_lei(code: str) -> bool:
    return bool(_LEI.fullmatch(code)) and int(_digits(code)) % 97 == 1


def valid_isin(code: str) -> bool:
    if not _ISIN.fullmatch(code):
        return False
    digits = _digits(code)[::-1]
    return (sum(map(int, digits[::2])) + sum(map(_DOUBLED.__getitem__, digits[1::2]))) % 10 == 0


def _is_invalid(path: str, value: str) -> bool:
    above, _, name = path.rpartition(".")
    if name in LEI_ELEMENTS:
        return not valid_lei(value)
    if name == "ISIN" or (name == "Id" and above.rpartition(".")[2] in INSTRUMENTS):
        return not valid_isin(value)
    return False


def _invalid_leaves(text: str) -> Counter[tuple[str, str]]:
    """How often each (path, invalid code) occurs in a row; none when it is not well-formed."""
    try:
        root = ElementTree.XML(text)
    except ElementTree.ParseError:
        # Not well-formed, or with prefixes that only the rest of its file declares.
        return Counter(leaf for leaf in leaf_values(text) or () if _is_invalid(*leaf))
    found: Counter[tuple[str, str]] = Counter()
    open_elements = [(root, "")]
    while open_elements:
        element, above = open_elements.pop()
        for inner in element:
            name = inner.tag.rpartition("}")[2]
            if len(inner):
                open_elements.append((inner, f"{above}{name}."))
            elif name in _CODE_ELEMENTS:
                leaf = (above + name, (inner.text or "").strip(XML_SPACE))
                if _is_invalid(*leaf):
                    found[leaf] += 1
    return found


def _invalid_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, paths, values, counts = [], [], [], []
        for row, text in enumerate(batch.column("xml").to_pylist()):
            for (path, value), count in (_invalid_leaves(text) if text is not None else {}).items():
                rows.append(row)
                paths.append(path)
                values.append(value)
                counts.append(count)
        found = batch.select(["file_path", "row_no"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*found.columns, pa.array(paths, pa.string()), pa.array(values, pa.string()), pa.array(counts, pa.int64())],
            names=["file_path", "row_no", "path", "value", "n"],
        )


def invalid_identifiers(rows: DataFrame) -> DataFrame:
    """One row per path and invalid LEI or ISIN: how often it occurs, and in how many files.

    ``rows`` has ``file_path``, ``row_no`` and ``xml``.  A row that arrived several times counts
    once; rows that are not well-formed are left out.  An empty code is invalid.
    """
    ship_library(rows.sparkSession)
    found = rows.select("file_path", "row_no", "xml").mapInArrow(
        _invalid_codes, "file_path string, row_no long, path string, value string, n long"
    )
    once = found.groupBy("file_path", "row_no", "path", "value").agg(F.max("n").alias("n"))
    per_file = once.groupBy("path", "value", "file_path").agg(F.sum("n").alias("n"))
    return per_file.groupBy("path", "value").agg(F.sum("n").alias("occurrences"), F.count("file_path").alias("files"))
