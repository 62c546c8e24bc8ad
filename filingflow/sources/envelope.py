"""Envelopes: the part of a submission before its first row element.

An envelope arrives cut at the first row, so its outer elements are still
open.  They are closed by replaying the tag sequence as a stack with Spark's
higher-order functions (``aggregate`` over the extracted tags), entirely inside
the JVM; the result is parsed with ``from_xml`` against an all-text envelope
layout.  An envelope that is empty, not XML, or cut inside a tag does not
parse and yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .rows import CORRUPT, strip_namespaces

# Start, end and empty-element tags.
_TAG = r"""<(?:/[A-Za-z_][\w.:\-]*\s*|[A-Za-z_][\w.:\-]*(?:\s+[^<>"']*(?:"[^"]*"|'[^']*'))*\s*/?)>"""
_NAME = r"^</?([A-Za-z_][\w.:\-]*)"
# Comments and CDATA sections can hold text that looks like tags.
_NO_MARKUP = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
# An element without content; one with attributes says something and stays.
_EMPTY_ELEMENT = r"<([A-Za-z_][\w.\-]*)\s*(/>|>\s*</\1\s*>)"


def open_elements(text: Column) -> Column:
    """Names of the elements still open at the end of ``text``, outermost first."""
    tags = F.regexp_extract_all(F.regexp_replace(text, _NO_MARKUP, ""), F.lit(_TAG), 0)

    def step(stack, tag):
        name = F.regexp_extract(tag, _NAME, 1)
        return (
            F.when(tag.startswith("</"), F.when(F.size(stack) > 0, F.slice(stack, 1, F.size(stack) - 1)).otherwise(stack))
            .when(tag.endswith("/>"), stack)
            .otherwise(F.concat(stack, F.array(name)))
        )

    return F.aggregate(tags, F.array().cast("array<string>"), step)


def close_open_elements(text: Column) -> Column:
    """``text`` followed by end tags for every element left open."""
    closers = F.transform(F.reverse(open_elements(text)), lambda n: F.concat(F.lit("</"), n, F.lit(">")))
    return F.concat(text, F.array_join(closers, ""))


def envelope_text(header: Column) -> Column:
    """The envelope as complete XML text, namespaces dropped (not yet checked)."""
    return strip_namespaces(close_open_elements(header))


def _parse(text: Column, layout: StructType) -> Column:
    """Text against a layout; NULL when not well-formed."""
    schema = StructType(list(layout.fields) + [StructField(CORRUPT, StringType(), True)])
    parsed = F.from_xml(
        text,
        schema,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT,
            "timeZone": "UTC",
            "ignoreNamespace": "true",
            "ignoreSurroundingSpaces": "true",
        },
    )
    ok = text.isNotNull() & parsed.isNotNull() & parsed[CORRUPT].isNull()
    return F.when(ok, parsed.dropFields(CORRUPT))


def parse_envelope(header: Column, layout: StructType) -> Column:
    """Typed envelope struct (all text leaves); NULL when not well-formed."""
    return _parse(envelope_text(header), layout)


def parse_loose_envelope(header: Column, layout: StructType) -> Column:
    """A struct with the elements that ``layout`` names, wherever they stand in the envelope.

    It is NULL when the envelope is not well-formed, and a field is NULL when its element
    is missing or a value in it has the wrong type.
    """
    text = envelope_text(header)
    parts = [F.nullif(F.regexp_extract(text, rf"(?s)<{f.name}(?=[\s>]).*</{f.name}\s*>", 0), F.lit("")) for f in layout.fields]
    typed = [_parse(part, f.dataType).alias(f.name) for part, f in zip(parts, layout.fields, strict=True)]
    return F.when(_parse(text, StructType([StructField("_probe", StringType())])).isNotNull(), F.struct(*typed))


def prune_empty_elements(text: Column) -> Column:
    """Remove elements with no content, and then the parents that this empties, at any depth.

    Each pass removes the innermost ones.  A text cannot nest deeper than it has end
    tags, which bounds the passes.
    """
    passes = F.sequence(F.lit(0), F.regexp_count(text, F.lit("</")))
    return F.aggregate(passes, text, lambda left, _: F.regexp_replace(left, _EMPTY_ELEMENT, ""))


def clean_envelope(header: Column, layout: StructType) -> Column:
    """Envelope text closed, without namespaces or empty elements; NULL if not well-formed."""
    well_formed = parse_envelope(header, layout).isNotNull()
    return F.when(well_formed, prune_empty_elements(envelope_text(header)))
