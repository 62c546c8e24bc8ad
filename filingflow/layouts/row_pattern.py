"""A pattern for row elements that are surely valid.

A well-formed row that matches has only elements and attributes of its layout, every
value converts to its type, and every code has its form.  Other rows may be valid too
(comments, prefixes, unusual numbers), so they need a full check; matching takes a small
part of the time of that check.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from .rules import element_of, leaf_pattern

_SPACE = r"[ \t\r\n]*+"
_DATE = (
    "[12][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_VALUES = {
    StringType(): "[^<]++",
    BooleanType(): "(?:true|false)",
    DateType(): _DATE,
    TimestampType(): _DATE + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{3})?Z",
    IntegerType(): "-?[0-9]{1,9}",
    LongType(): "-?[0-9]{1,18}",
}


def _value(data_type: DataType) -> str | None:
    """The pattern of values that surely convert to a type."""
    if isinstance(data_type, DecimalType):
        whole, places = data_type.precision - data_type.scale, data_type.scale
        return f"-?[0-9]{{1,{whole}}}" + (f"(?:[.][0-9]{{1,{places}}})?" if places else "")
    return _VALUES.get(data_type)


def _attributes(struct: StructType) -> str:
    found = ""
    for field in struct.fields:
        if field.name.startswith("_") and field.name != "_VALUE" and field.dataType == StringType():
            value = leaf_pattern(field.name) or '[^"<]++'
            found += f'(?: {re.escape(field.name[1:])}="{value}")?+'
    return found


def _content(struct: StructType) -> str:
    """What stands between the tags of an element: its text, or its child elements in any order."""
    if "_VALUE" in struct.names:
        return _value(struct["_VALUE"].dataType) or "(?!)"
    children = "|".join(_element(field) for field in struct.fields if not field.name.startswith("_"))
    return f"(?:{_SPACE}<(?:{children or '(?!)'}))*+{_SPACE}"


def _element(field: StructField) -> str:
    """An element without the bracket that opens it."""
    name, data_type = re.escape(field.name), element_of(field.dataType)
    if isinstance(data_type, StructType):
        empty = "" if "_VALUE" in data_type.names else "/>|"
        return f"{name}{_attributes(data_type)}(?:{empty}>{_content(data_type)}</{name}>)"
    code = leaf_pattern(field.name) if data_type == StringType() else None
    value = f"{_SPACE}{code}{_SPACE}" if code else _value(data_type) or "(?!)"
    return f"{name}>{value}</{name}>"


def row_pattern(row_tag: str, layout: StructType) -> str:
    """The pattern (for ``rlike``) of rows of a layout that surely pass every check if they are well-formed."""
    return rf"\A<{_element(StructField(row_tag, layout))}\z"
