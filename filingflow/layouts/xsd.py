"""Row validation schema generated from a layout.

Each struct becomes a complex type that accepts its own child elements in any
order and any number (an unbounded choice), so the schema rejects exactly the
elements the layout has no place for.  Leaves are text; leaves named like a
currency, LEI or venue code carry the matching pattern on a ``xs:token`` base,
which trims the value before the check.  Type conversion (decimals, dates,
flags) is left to the typed parse, so a row that only fails conversion still
passes this schema.
"""

from __future__ import annotations

import hashlib
from xml.sax.saxutils import quoteattr

from pyspark.sql.types import ArrayType, StructType

from .rules import element_of, is_pass_through, leaf_pattern

_XS = "http://www.w3.org/2001/XMLSchema"


def _simple(pattern: str | None) -> str:
    if pattern is None:
        return ""
    return (
        '<xs:simpleType><xs:restriction base="xs:token">'
        f"<xs:pattern value={quoteattr(pattern)}/>"
        "</xs:restriction></xs:simpleType>"
    )


def _attributes(struct: StructType) -> str:
    parts = []
    for f in struct.fields:
        if f.name.startswith("_") and f.name != "_VALUE":
            pattern = leaf_pattern(f.name)
            if pattern is None:
                parts.append(f'<xs:attribute name="{f.name[1:]}" type="xs:string"/>')
            else:
                parts.append(f'<xs:attribute name="{f.name[1:]}">{_simple(pattern)}</xs:attribute>')
    parts.append('<xs:anyAttribute processContents="skip"/>')
    return "".join(parts)


def _element(name: str, field) -> str:
    data_type = element_of(field.dataType)
    if isinstance(data_type, StructType):
        return f'<xs:element name="{name}">{_complex(data_type)}</xs:element>'
    if is_pass_through(field):
        return f'<xs:element name="{name}" type="xs:anyType"/>'
    pattern = leaf_pattern(name)
    if pattern is None:
        return f'<xs:element name="{name}" type="xs:string"/>'
    return f'<xs:element name="{name}">{_simple(pattern)}</xs:element>'


def _complex(struct: StructType) -> str:
    names = [f.name for f in struct.fields]
    if "_VALUE" in names:
        return (
            "<xs:complexType><xs:simpleContent>"
            f'<xs:extension base="xs:string">{_attributes(struct)}</xs:extension>'
            "</xs:simpleContent></xs:complexType>"
        )
    children = "".join(_element(f.name, f) for f in struct.fields if not f.name.startswith("_"))
    choice = f'<xs:choice minOccurs="0" maxOccurs="unbounded">{children}</xs:choice>' if children else ""
    return f"<xs:complexType>{choice}{_attributes(struct)}</xs:complexType>"


def row_xsd(root: str, layout: StructType) -> str:
    """XSD text validating one row element named ``root`` against ``layout``."""
    return (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<xs:schema xmlns:xs="{_XS}" elementFormDefault="qualified">'
        f'<xs:element name="{root}">{_complex(layout)}</xs:element>'
        "</xs:schema>"
    )


def xsd_file_name(root: str, text: str) -> str:
    """A content-addressed file name for a validation schema."""
    return f"{root.lower()}_row_{hashlib.sha1(text.encode()).hexdigest()[:12]}.xsd"


# Typed contract schema ---------------------------------------------------------------
#
# The same layout written as a typed message schema: decimals with their digit
# facets, dates, date-times, flags and integers.  A reader can type rows
# straight from this text (see ``filingflow.sources.contract``).


def _type_name(data_type) -> str:
    from pyspark.sql.types import (
        BooleanType,
        DateType,
        DecimalType,
        IntegerType,
        LongType,
        TimestampType,
    )

    if isinstance(data_type, DecimalType):
        return f"Decimal{data_type.precision}x{data_type.scale}"
    if isinstance(data_type, DateType):
        return "xs:date"
    if isinstance(data_type, TimestampType):
        return "xs:dateTime"
    if isinstance(data_type, BooleanType):
        return "xs:boolean"
    if isinstance(data_type, IntegerType):
        return "xs:int"
    if isinstance(data_type, LongType):
        return "xs:long"
    return "xs:string"


def _decimal_types(struct: StructType, found: set) -> set:
    from pyspark.sql.types import DecimalType

    for f in struct.fields:
        inner = element_of(f.dataType)
        if isinstance(inner, StructType):
            _decimal_types(inner, found)
        elif isinstance(inner, DecimalType):
            found.add((inner.precision, inner.scale))
    return found


def _typed_complex(struct: StructType) -> str:
    names = [f.name for f in struct.fields]
    attributes = "".join(
        f'<xs:attribute name="{f.name[1:]}" type="{_type_name(f.dataType)}"/>'
        for f in struct.fields
        if f.name.startswith("_") and f.name != "_VALUE"
    )
    if "_VALUE" in names:
        base = _type_name(struct["_VALUE"].dataType)
        return (
            "<xs:complexType><xs:simpleContent>"
            f'<xs:extension base="{base}">{attributes}</xs:extension>'
            "</xs:simpleContent></xs:complexType>"
        )
    children = []
    for f in struct.fields:
        if f.name.startswith("_"):
            continue
        repeated = ' maxOccurs="unbounded"' if isinstance(f.dataType, ArrayType) else ""
        inner = element_of(f.dataType)
        if isinstance(inner, StructType):
            children.append(f'<xs:element name="{f.name}" minOccurs="0"{repeated}>{_typed_complex(inner)}</xs:element>')
        else:
            children.append(f'<xs:element name="{f.name}" type="{_type_name(inner)}" minOccurs="0"{repeated}/>')
    return f"<xs:complexType><xs:sequence>{''.join(children)}</xs:sequence>{attributes}</xs:complexType>"


def contract_xsd(root: str, layout: StructType) -> str:
    """Typed XSD text for one row element named ``root`` with the given layout."""
    simple = "".join(
        f'<xs:simpleType name="Decimal{p}x{s}"><xs:restriction base="xs:decimal">'
        f'<xs:totalDigits value="{p}"/><xs:fractionDigits value="{s}"/></xs:restriction></xs:simpleType>'
        for p, s in sorted(_decimal_types(layout, set()))
    )
    return (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<xs:schema xmlns:xs="{_XS}" elementFormDefault="qualified">'
        f'{simple}<xs:element name="{root}">{_typed_complex(layout)}</xs:element>'
        "</xs:schema>"
    )
