"""Building blocks for the fixed XML layouts.

Layouts are Spark ``StructType`` values written by hand from the message
definitions: one struct per XML element, arrays for repeated elements, an
``_VALUE`` field for element text next to ``_Name`` attribute fields.  The same
struct drives three things: the typed parse (``from_xml``), the validation
schema (see :mod:`filingflow.layouts.xsd`) and the flattening specs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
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

STR = StringType()
INT = IntegerType()
LONG = LongType()
BOOL = BooleanType()
DATE = DateType()
TS = TimestampType()
# Amounts, prices, quantities and multipliers.
AMOUNT = DecimalType(25, 5)
# Percentages, yields, rates, deltas and factors.
RATE = DecimalType(25, 10)

# Metadata key marking a string leaf that keeps nested markup as text
# (validated as any content).
PASS_THROUGH = "filingflow.pass_through"


def S(**fields: DataType | StructField) -> StructType:
    """A struct whose fields appear in keyword order; every field is nullable."""
    out = []
    for name, spec in fields.items():
        if isinstance(spec, StructField):
            out.append(StructField(name, spec.dataType, True, spec.metadata))
        else:
            out.append(StructField(name, spec, True))
    return StructType(out)


def A(element: DataType) -> ArrayType:
    """A repeated element."""
    return ArrayType(element, True)


def text_block() -> StructField:
    """A leaf whose content is kept as text even when it holds child elements."""
    return StructField("_", STR, True, {PASS_THROUGH: True})


def merge(*structs: StructType, **extra: DataType | StructField) -> StructType:
    """Concatenate the fields of several structs, then ``extra``."""
    fields = [f for s in structs for f in s.fields]
    return StructType(fields + list(S(**extra).fields))


# Text with a currency attribute, e.g. <Amt Ccy="EUR">1.5</Amt>.
AMT = S(_VALUE=AMOUNT, _Ccy=STR)
# Amount plus a separate sign flag; the sign is never applied to the value.
MONEY = S(Amt=AMT, Sgn=BOOL)
