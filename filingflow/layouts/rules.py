"""Value rules applied when row validation is on.

A leaf is checked against a pattern chosen by its element (or attribute) name:
currency codes, legal entity identifiers and trading venue codes.  Values are
trimmed before the check.
"""

from __future__ import annotations

import re

from pyspark.sql.types import ArrayType, StructType

from .types import PASS_THROUGH

# Pattern per kind of code, as published for the message fields.
CURRENCY = "[A-Z]{3}"
LEI = "[A-Z0-9]{18}[0-9]{2}"
VENUE = "[A-Z0-9]{4}"

# Elements carrying a venue (market identifier) code.
VENUE_ELEMENTS = ("TradVn", "MIC", "PltfmIdr")


def leaf_pattern(name: str) -> str | None:
    """The pattern a leaf named ``name`` must match, or None.

    ``name`` is an element name or an attribute written as ``_Name``.
    """
    bare = name[1:] if name.startswith("_") else name
    if bare == "Ccy" or (not name.startswith("_") and bare.endswith("Ccy")):
        return CURRENCY
    if bare == "LEI":
        return LEI
    if bare in VENUE_ELEMENTS:
        return VENUE
    return None


def is_pass_through(field) -> bool:
    return bool(field.metadata.get(PASS_THROUGH))


def element_of(data_type):
    """The element type of a repeated element, else the type itself."""
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def children_by_path(layout: StructType, root: str) -> dict[str, dict]:
    """Map each element path to its allowed children and attributes.

    Returns {path: {"elements": {name: kind}, "attributes": set}} where kind is
    "struct", "text", or "any" (content kept as text, not checked).
    """
    out: dict[str, dict] = {}

    def walk(path: str, struct: StructType) -> None:
        elements, attributes = {}, set()
        for f in struct.fields:
            if f.name == "_VALUE":
                continue
            if f.name.startswith("_"):
                attributes.add(f.name[1:])
                continue
            inner = element_of(f.dataType)
            if isinstance(inner, StructType):
                elements[f.name] = "struct"
                walk(f"{path}.{f.name}", inner)
            else:
                elements[f.name] = "any" if is_pass_through(f) else "text"
        out[path] = {"elements": elements, "attributes": attributes}

    walk(root, layout)
    return out


def compiled_patterns() -> dict[str, re.Pattern]:
    return {p: re.compile(p) for p in (CURRENCY, LEI, VENUE)}
