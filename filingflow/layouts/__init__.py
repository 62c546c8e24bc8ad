"""Fixed XML layouts of the supported regimes.

A :class:`Layout` bundles what the engine needs to know about one regime's
files: the repeating row element, the row struct, and the envelope struct.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from . import emir, mifir


@dataclass(frozen=True)
class Layout:
    regime: str
    row_tag: str
    row: StructType
    envelope: StructType
    # Whether the envelope's fields are elements that may stand anywhere in it, not children of its root.
    loose_envelope: bool = False
    # XSD text that rows are validated by; by default it is generated from ``row``.
    row_schema: str | None = None


EMIR = Layout("EMIR", emir.ROW_TAG, emir.ROW, emir.ENVELOPE)
MIFIR = Layout("MIFIR", mifir.ROW_TAG, mifir.ROW, mifir.ENVELOPE)

LAYOUTS = {EMIR.regime: EMIR, MIFIR.regime: MIFIR}


def layout_for(regime: str) -> Layout | None:
    """The layout registered for ``regime``, or None for a regime known by settings only."""
    return LAYOUTS.get(regime.upper())


def generic_layout(regime: str, row_tag: str) -> Layout:
    """Layout of a regime configured by settings alone.

    Rows are only checked for being well-formed and keep no typed payload; the
    envelope is not typed.  Such a regime gets bronze tables but no silver ones.
    """
    return Layout(regime.upper(), row_tag, StructType([]), StructType([]))
