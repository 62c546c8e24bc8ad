"""A slow, obvious reading of row elements, used as the expected side of tests.

Each row's text is parsed with the standard library, one row at a time, and
checked leaf by leaf against the row layout: decimals, dates, timestamps,
flags and integers must convert; with validation on, every element must have a
place in the layout and currency, LEI and venue codes must match their
patterns.  Nothing here uses Spark.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
import xml.etree.ElementTree as ET

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructType,
    TimestampType,
)

_NS_DECL = re.compile(r"""\s+xmlns(:[A-Za-z_][\w.\-]*)?\s*=\s*("[^"]*"|'[^']*')""")
_PREFIX = re.compile(r"<(/?)[A-Za-z_][\w.\-]*:")
_DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
_INT = re.compile(r"^[+-]?\d+$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(:(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$")

CURRENCY = re.compile(r"[A-Z]{3}")
LEI = re.compile(r"[A-Z0-9]{18}[0-9]{2}")
VENUE = re.compile(r"[A-Z0-9]{4}")
VENUE_ELEMENTS = {"TradVn", "MIC", "PltfmIdr"}


class Bad(Exception):
    """The row does not convert."""


def local(tag: str) -> str:
    return tag.split("}", 1)[-1]


def parse(text: str | None):
    """The row's root element, namespaces dropped; None when not well-formed."""
    if text is None:
        return None
    cleaned = _PREFIX.sub(r"<\1", _NS_DECL.sub("", text))
    try:
        return ET.fromstring(cleaned)
    except ET.ParseError:
        return None


def _decimal(text: str, data_type: DecimalType):
    if not _DECIMAL.match(text):
        raise Bad(text)
    value = decimal.Decimal(text).quantize(decimal.Decimal(1).scaleb(-data_type.scale), decimal.ROUND_HALF_UP)
    if len(value.as_tuple().digits) - max(0, -value.as_tuple().exponent) > data_type.precision - data_type.scale:
        if value != 0:
            raise Bad(text)
    return value


def _timestamp(text: str):
    m = _TS.match(text)
    if not m:
        raise Bad(text)
    day = dt.date.fromisoformat(m.group(1))
    hour, minute, second = int(m.group(2)), int(m.group(3)), int(m.group(5) or 0)
    if hour > 23 or minute > 59 or second > 59:
        raise Bad(text)
    frac = m.group(6) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    value = dt.datetime(day.year, day.month, day.day, hour, minute, second, micros, tzinfo=dt.timezone.utc)
    zone = m.group(7)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        value -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return value


def convert(text: str, data_type):
    """Typed value of a trimmed leaf; raises Bad when it does not convert."""
    if isinstance(data_type, DecimalType):
        return _decimal(text, data_type)
    if isinstance(data_type, DateType):
        if not _DATE.match(text):
            raise Bad(text)
        try:
            return dt.date.fromisoformat(text)
        except ValueError as err:
            raise Bad(text) from err
    if isinstance(data_type, TimestampType):
        try:
            return _timestamp(text)
        except ValueError as err:
            raise Bad(text) from err
    if isinstance(data_type, BooleanType):
        lowered = text.lower()
        if lowered not in ("true", "false"):
            raise Bad(text)
        return lowered == "true"
    if isinstance(data_type, (IntegerType, LongType)):
        if not _INT.match(text):
            raise Bad(text)
        return int(text)
    return text


def _pattern_for(name: str, attribute: bool):
    if name == "Ccy" or (not attribute and name.endswith("Ccy")):
        return CURRENCY
    if name == "LEI":
        return LEI
    if name in VENUE_ELEMENTS:
        return VENUE
    return None


def _convert(text: str, data_type, failures: list[str], where: str):
    try:
        return convert(text, data_type)
    except Bad:
        failures.append(where)
        return None


def _read(element, struct: StructType, path: str, issues: list[str], failures: list[str]):
    """A dict for ``element`` against ``struct``.

    Rule breaches are recorded in ``issues`` and failed conversions in ``failures``.
    """
    out = {}
    fields = {f.name: f for f in struct.fields}
    for attr, value in element.attrib.items():
        name = local(attr)
        pattern = _pattern_for(name, True)
        if pattern is not None and not pattern.fullmatch(value.strip()):
            issues.append(f"{path}@{name}")
        f = fields.get("_" + name)
        if f is not None:
            out["_" + name] = _convert(value.strip(), f.dataType, failures, f"{path}@{name}")
    if "_VALUE" in fields:
        text = (element.text or "").strip()
        out["_VALUE"] = _convert(text, fields["_VALUE"].dataType, failures, path) if text else None
    for child in element:
        name = local(child.tag)
        f = fields.get(name)
        if f is None or name.startswith("_"):
            issues.append(f"{path}.{name}")
            continue
        data_type = f.dataType
        repeated = isinstance(data_type, ArrayType)
        inner = data_type.elementType if repeated else data_type
        if isinstance(inner, StructType):
            value = _read(child, inner, f"{path}.{name}", issues, failures)
        else:
            if len(child) and not f.metadata:
                issues.append(f"{path}.{name}/*")
            text = (child.text or "").strip()
            pattern = _pattern_for(name, False)
            if pattern is not None and not pattern.fullmatch(text):
                issues.append(f"{path}.{name}")
            if f.metadata:
                value = ET.tostring(child, encoding="unicode")
            else:
                value = _convert(text, inner, failures, f"{path}.{name}") if text else None
            for attr, attr_value in child.attrib.items():
                attr_pattern = _pattern_for(local(attr), True)
                if attr_pattern is not None and not attr_pattern.fullmatch(attr_value.strip()):
                    issues.append(f"{path}.{name}@{local(attr)}")
        if repeated:
            out.setdefault(name, []).append(value)
        else:
            out[name] = value
    return out


def check(text: str | None, layout: StructType, row_tag: str):
    """(parse_failed, rule_failed, payload) for one row's text.

    ``parse_failed``: not well-formed, or a leaf does not convert.
    ``rule_failed``: not well-formed, or an element without a place in the
    layout, or a code off its pattern.  ``payload`` is None when parsing failed.
    """
    root = parse(text)
    if root is None:
        return True, True, None
    issues: list[str] = []
    failures: list[str] = []
    if local(root.tag) != row_tag:
        issues.append(local(root.tag))
    payload = _read(root, layout, row_tag, issues, failures)
    if failures:
        return True, bool(issues), None
    return False, bool(issues), payload


def get(payload, path: str):
    """A value by dotted path; None when any step is absent."""
    node = payload
    for step in path.split("."):
        if node is None:
            return None
        node = node.get(step) if isinstance(node, dict) else None
    return node


_ANY_TAG = re.compile(r"<[^<>]*>")
_START_NAME = re.compile(r"^<([A-Za-z_][\w.:\-]*)")


def close_envelope(text: str | None) -> str | None:
    """``text`` with an end tag appended for every element still open."""
    if text is None:
        return None
    stack: list[str] = []
    for m in _ANY_TAG.finditer(text):
        tag = m.group(0)
        if tag.startswith(("<?", "<!")):
            continue
        if tag.startswith("</"):
            if stack:
                stack.pop()
        elif not tag.endswith("/>"):
            name = _START_NAME.match(tag)
            if name:
                stack.append(name.group(1))
    return text + "".join(f"</{n}>" for n in reversed(stack))


def envelope(text: str | None):
    """Root element of the closed envelope without namespaces; None when not well-formed."""
    closed = close_envelope(text)
    if closed is None or not closed.strip():
        return None
    return parse(closed)


def find_text(root, path: str) -> str | None:
    """Trimmed text at a dotted path below ``root``; None when absent or empty."""
    node = root
    for step in path.split("."):
        if node is None:
            return None
        node = next((c for c in node if local(c.tag) == step), None)
    if node is None:
        return None
    text = (node.text or "").strip()
    return text or None


def to_timestamp(text: str | None):
    if text is None:
        return None
    try:
        return _timestamp(text)
    except (Bad, ValueError):
        return None


def to_int(text: str | None):
    if text is None or not _INT.match(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None
