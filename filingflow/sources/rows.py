"""Typed parsing of row elements held as XML text.

A landed submission is split into row elements (``Stat``, ``Tx``); each row's
text is parsed on its own with Spark's ``from_xml``, so a broken row can never
hide or alter its neighbours and a huge file spreads over many tasks.

Two verdicts are computed per row:

* ``parse_failed`` – the text is not well-formed, or a leaf does not convert to
  its declared type (decimal, date, timestamp, flag, integer).
* ``rule_failed`` – with validation on, the row has an element the layout has
  no place for, or a currency, LEI or venue code off its pattern.

A row is *corrupt* when either holds; the typed payload is kept whenever the
parse succeeded, so rule breaches stay visible in the flattened tables.

Most rows match a pattern that only valid rows match (``layouts.row_pattern``).  The
slow checks, validation by schema above all, are left to the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructField, StructType

from ..layouts import Layout
from ..layouts.row_pattern import row_pattern
from ..layouts.xsd import row_xsd, xsd_file_name
from ..session import stage_text

CORRUPT = "corrupted_record"
_VALID = "_surely_valid"

# Namespace declarations and element prefixes are removed before parsing:
# the layouts carry no namespace.
_XMLNS = r"""\s+xmlns(:[A-Za-z_][\w.\-]*)?\s*=\s*("[^"]*"|'[^']*')(?=[^<>]*>)"""
_PREFIX = r"<(/?)[A-Za-z_][\w.\-]*:"
# A colon before anything but a digit; times have other colons, and no element's name begins with a digit.
_COLON_IN_NAME = r"\A(?:[^:]*+:[0-9])*+[^:]*+:[^0-9]"
# Comments and processing instructions; the first group keeps CDATA sections.
_REMARKS = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->|<\?.*?\?>"
# A comma inside a JSON value, as opposed to one between values.
_COMMA_IN_VALUE = r"""[^"}\]],|,[^"{\[]"""


def strip_namespaces(text: Column) -> Column:
    """Drop namespace declarations and element prefixes from XML text; most texts have none and stay as they are."""
    plain = F.regexp_replace(F.regexp_replace(text, _XMLNS, ""), _PREFIX, "<$1")
    return F.when(text.contains("xmlns") | text.rlike(_COLON_IN_NAME), plain).otherwise(text)


def _decimals(layout: DataType) -> DataType | None:
    """The part of a layout that leads to decimals, with these as text; None without any."""
    if isinstance(layout, ArrayType):
        element = _decimals(layout.elementType)
        return element and ArrayType(element)
    if isinstance(layout, StructType):
        fields = [StructField(f.name, part) for f in layout.fields if (part := _decimals(f.dataType))]
        return StructType(fields) if fields else None
    return StringType() if isinstance(layout, DecimalType) else None


def _decimal_comma(plain: Column, layout: StructType) -> Column:
    """True for a row with a comma in a decimal; only rows with a comma in some text are read again."""
    decimals = _decimals(layout)
    if decimals is None:
        return F.lit(False)
    values = F.to_json(F.from_xml(plain, decimals, _options()))
    comma = plain.contains(",") & plain.rlike(r">[^<>,]*+,[^<>]*+<")
    return F.when(comma, F.coalesce(values.rlike(_COMMA_IN_VALUE), F.lit(False))).otherwise(False)


def _goes_on(plain: Column, row_tag: str) -> Column:
    """True for text in which something follows the end of its first element.

    Up to every end tag but the last, more elements of the row's name must have begun than
    ended; the last one ends the text.
    """
    ends = plain.rlike(rf"</{row_tag}\s*>[ \t\r\n]*+\z") | plain.rlike(rf"\A[ \t\r\n]*+<{row_tag}(\s[^<>]*)?/>[ \t\r\n]*+\z")
    several = plain.rlike(rf"(?s)</{row_tag}.*</{row_tag}")
    parts = F.split(plain, rf"</{row_tag}\s*>")
    begun = F.lit(rf"<{row_tag}(\s[^<>]*)?(?<!/)>")
    # The number of open elements, or -1 once all have ended before the text does.
    left = F.aggregate(
        F.slice(parts, 1, F.greatest(F.size(parts) - 2, F.lit(0))),
        F.lit(0),
        lambda open_, part: F.when(open_ < 0, open_).otherwise(
            F.when(open_ + F.regexp_count(part, begun) > 1, open_ + F.regexp_count(part, begun) - 1).otherwise(-1)
        ),
    )
    return ~ends | F.when(several, left < 0).otherwise(False)


def loosely_read(text: Column, layout: StructType, row_tag: str) -> Column:
    """True for text that ``from_xml`` accepts although it is no row element with plain decimals.

    Spark drops commas from decimals, so ``1,50`` would become 150, and it stops at
    the end of the first element, whatever follows.
    """
    plain = F.when(text.contains("<!") | text.contains("<?"), F.regexp_replace(text, _REMARKS, "$1")).otherwise(text)
    return _goes_on(plain, row_tag) | _decimal_comma(plain, layout)


def narrowed(layout: StructType, elements: Iterable[str], checked: bool = True) -> StructType:
    """The layout with these elements (dotted paths) whole, and elsewhere only what a row can fail on.

    With ``checked`` off nothing else is kept, for rows whose verdict is known.

    Any text is a string, so a string leaf never makes a row corrupt.  Rows read by the
    narrowed layout have the same verdict and the same values in ``elements``, in about half the time.
    """
    kept = [path.split(".") for path in elements]

    def keep(part: DataType, wanted: list[list[str]]) -> DataType | None:
        if [] in wanted:
            return part
        if isinstance(part, ArrayType):
            element = keep(part.elementType, wanted)
            return element and ArrayType(element)
        if not isinstance(part, StructType):
            return part if checked and not isinstance(part, StringType) else None
        if "_VALUE" in part.names:
            # The text of an element is read by the attributes beside it.
            return part if wanted or keep(part["_VALUE"].dataType, []) else None
        fields = []
        for field in part.fields:
            if (found := keep(field.dataType, [path[1:] for path in wanted if path[0] == field.name])) is not None:
                fields.append(StructField(field.name, found, field.nullable, field.metadata))
        return StructType(fields) if fields else None

    return keep(layout, kept) or StructType([])


def _options(**extra: str) -> dict[str, str]:
    return {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "timeZone": "UTC",
        "ignoreNamespace": "true",
        "ignoreSurroundingSpaces": "true",
        **extra,
    }


def _parsed(plain: Column, layout: StructType) -> tuple[Column, Column]:
    """``typed_parse`` for text without namespaces."""
    schema = StructType(list(layout.fields) + [StructField(CORRUPT, StringType(), True)])
    parsed = F.from_xml(plain, schema, _options())
    failed = plain.isNull() | parsed.isNull() | parsed[CORRUPT].isNotNull()
    if not layout.fields:
        # Nothing to type: the parse only checks that the text is well-formed.
        return F.lit(None).cast("string"), failed
    payload = F.when(~failed, parsed.dropFields(CORRUPT))
    return payload, failed


def typed_parse(text: Column, layout: StructType) -> tuple[Column, Column]:
    """(payload, parse_failed) for XML text against ``layout``.

    The payload is NULL when the parse failed; ``parse_failed`` is never NULL.
    """
    return _parsed(strip_namespaces(text), layout)


def validation_path(spark: SparkSession, layout: Layout) -> str:
    """Path of the row validation schema, staged in the shared folder."""
    text = layout.row_schema or row_xsd(layout.row_tag, layout.row)
    return stage_text(spark, xsd_file_name(layout.row_tag, text), text)


def rule_check(spark: SparkSession, text: Column, layout: Layout) -> Column:
    """True when the row is not well-formed or breaks a layout or value rule."""
    probe = StructType([StructField("_probe", StringType(), True), StructField(CORRUPT, StringType(), True)])
    checked = F.from_xml(
        strip_namespaces(text),
        probe,
        _options(rowValidationXSDPath=validation_path(spark, layout)),
    )
    # Inside an array the check is named, and so done, once, also where only some rows need it.
    return text.isNull() | F.exists(F.array(checked), lambda c: c.isNull() | c[CORRUPT].isNotNull())


def parse_rows(
    spark: SparkSession,
    rows: DataFrame,
    text_col: str,
    layout: Layout,
    validate: bool = False,
    payload_col: str = "row",
    elements: Iterable[str] | None = None,
) -> DataFrame:
    """Add ``payload_col`` (typed struct), ``parse_failed``, ``rule_failed`` and ``corrupt``.

    ``rule_failed`` is False when ``validate`` is off.  With ``elements`` the payload
    holds these alone.
    """
    text = F.col(text_col)
    if not layout.row.fields:
        payload, failed = typed_parse(text, layout.row)
        valid = F.lit(False)
    else:
        pattern = row_pattern(layout.row_tag, layout.row)
        plain = F.when(text.rlike(pattern), text).otherwise(strip_namespaces(text))
        valid = F.coalesce(text.rlike(pattern) | plain.rlike(pattern), F.lit(False))
        doubts = loosely_read(plain, layout.row, layout.row_tag)
        if elements is None:
            payload, broken = _parsed(plain, layout.row)
        else:
            elements = list(elements)
            payload, broken = _parsed(plain, narrowed(layout.row, elements, checked=False))
            doubts = _parsed(plain, narrowed(layout.row, elements))[1] | doubts
        failed = broken | F.when(valid, False).otherwise(doubts)
        payload = F.when(~failed, payload)
    # The verdicts below refer to these columns by name, so that no row is parsed again for them.
    out = rows.withColumns({payload_col: payload, "parse_failed": failed, _VALID: valid})
    if validate:
        # A message schema of its own may ask for more than the layout shows.
        known = F.col(_VALID) & ~F.col("parse_failed") if layout.row_schema is None else F.lit(False)
        out = out.withColumn("rule_failed", F.when(known, False).otherwise(rule_check(spark, text, layout)))
    else:
        out = out.withColumn("rule_failed", F.lit(False))
    return out.drop(_VALID).withColumn("corrupt", F.col("parse_failed") | F.col("rule_failed"))


def file_name_of(path: Column) -> Column:
    """The last segment of a file path, kept exactly as written."""
    return F.substring_index(path, "/", -1)
