"""Transaction reports without the identity of natural persons.

Each person gets a pseudonym: a keyed hash (HMAC-SHA256) of what identifies them.  It is the
same in all rows and runs with one secret, and nobody can compute or test one without it.
"""

from __future__ import annotations

import hmac
import json
import re
from collections.abc import Iterator
from datetime import date
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_library
from ..sources.leaves import XML_SPACE

PERSON = "Prsn"
_DATE = re.compile(r"(\d{4}-\d\d-\d\d)(Z|[+-]\d\d:\d\d)?")


def pseudonym(leaves: list[tuple[str, str]], secret: bytes) -> str:
    """The pseudonym of a person with these (path below the person, text) leaves.

    An identifier and its scheme name the person; without one, names and date of birth do.
    """
    known: dict[str, str] = {}
    for path, text in leaves:
        name = "Othr.SchmeNm" if path.startswith("Othr.SchmeNm") else path
        known.setdefault(name, text.strip(XML_SPACE).lower())
    by = ("Othr.Id", "Othr.SchmeNm") if known.get("Othr.Id") else ("FrstNm", "Nm", "BirthDt")
    identity = json.dumps([[name, known.get(name, "")] for name in by])
    return hmac.digest(secret, identity.encode(), "sha256").hex()[:32]


def birth_year(text: str) -> str:
    """1 January of a date's year; empty for text that is no date."""
    found = _DATE.fullmatch(text.strip(XML_SPACE))
    try:
        return f"{date.fromisoformat(found[1]).year:04}-01-01" if found else ""
    except ValueError:
        return ""


def masked(text: str, secret: bytes) -> tuple[str, list[str]] | None:
    """(row with masked persons, their pseudonyms in order); None when not well-formed."""
    out: list[str] = []
    names: list[str] = []
    texts: list[str] = []  # of the element that began last, while it has no child
    persons: list[dict] = []  # open persons, the innermost last
    people: list[str] = []
    leaf = False  # whether the innermost open element has no child yet

    def flush() -> None:
        out.append(escape("".join(texts), {"\r": "&#13;"}))
        texts.clear()

    def begin(name: str, attributes: dict[str, str]) -> None:
        nonlocal leaf
        flush()
        names.append(name.rpartition(":")[2])
        out.append("<" + name + "".join(f" {k}={quoteattr(v)}" for k, v in attributes.items()) + ">")
        leaf = True
        if names[-1] == PERSON:
            persons.append({"depth": len(names), "number": len(people), "leaves": [], "places": []})
            people.append("")

    def end(name: str) -> None:
        nonlocal leaf
        if leaf and persons and persons[-1]["depth"] < len(names):
            person = persons[-1]
            path = names[person["depth"] :]
            value = "".join(texts)
            person["leaves"].append((".".join(path), value))
            if path[-1] == "BirthDt":
                texts[:] = [birth_year(value)]
            elif path[-1] != "CtryOfBrnch" and "SchmeNm" not in path:
                texts.clear()
                person["places"].append(len(out))
        flush()
        leaf = False
        out.append(f"</{name}>")
        if persons and persons[-1]["depth"] == len(names):
            person = persons.pop()
            people[person["number"]] = pseudonym(person["leaves"], secret)
            for place in person["places"]:
                out[place] = people[person["number"]]
        names.pop()

    def instruction(target: str, data: str) -> None:
        if not persons:
            flush()
            out.append(f"<?{target} {data}?>")

    parser = expat.ParserCreate()
    parser.ProcessingInstructionHandler = instruction
    parser.StartElementHandler, parser.EndElementHandler = begin, end
    parser.CharacterDataHandler = texts.append
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return "".join(out), people


def mask_persons(rows: DataFrame, secret: bytes) -> DataFrame:
    """(file_path, row_no, masked_xml, person_ids) for every row of (file_path, row_no, xml).

    Below a person, texts become the person's pseudonym; the branch country and the scheme of
    an identifier stay, and of a date of birth the year.  Comments, and instructions inside a person, are
    dropped, since they may name anybody.  Rows that are not well-formed give NULL.  The secret only travels with the tasks.
    """
    ship_library(rows.sparkSession)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text and masked(text, secret) for text in batch.column("xml").to_pylist()]
            columns = [
                pa.array([row[0] if row else None for row in found], pa.string()),
                pa.array([(row[1] or None) if row else None for row in found], pa.list_(pa.string())),
            ]
            kept = batch.select(["file_path", "row_no"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=["file_path", "row_no", "masked_xml", "person_ids"])

    return rows.select("file_path", "row_no", "xml").mapInArrow(
        mask, "file_path string, row_no long, masked_xml string, person_ids array<string>"
    )
