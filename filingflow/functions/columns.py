"""Column builders for flattening typed rows into wide tables.

Each builder returns plain Spark column expressions, so a whole table compiles
to one projection that stays inside whole-stage code generation.  Paths are
dotted element paths relative to a struct column; a missing ancestor gives
NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


_BUILT: dict = {}


def built_once(key: str, build: Callable[[], list[Column]]) -> list[Column]:
    """Column expressions built once per Spark application and reused.

    A wide table is hundreds of nested-field expressions; building them costs
    thousands of calls from Python into the JVM.  The expressions refer to
    input columns by name only, so one list serves every query of the
    application.
    """
    sc = SparkContext._active_spark_context
    cache_key = (sc.applicationId if sc is not None else None, key)
    if cache_key not in _BUILT:
        _BUILT[cache_key] = build()
    return _BUILT[cache_key]


_PATH = "_filingflow_path"


def _marked(column: Column, name: str) -> Column:
    try:
        setattr(column, _PATH, name)
    except AttributeError:
        pass
    return column


def path_root(name: str) -> Column:
    """The named struct column ``name``, as a root for ``at``."""
    return _marked(F.col(name), name)


def at(root: Column, path: str) -> Column:
    """The value at a dotted ``path`` under ``root``; NULL when any ancestor is NULL.

    Through an array the result is an array of the field, one slot per element.
    From a ``path_root`` the whole path is one column reference, a single call
    into the JVM instead of one per step (wide tables read hundreds of paths).
    """
    # Read the mark from the instance itself: attribute access on a Column
    # would otherwise mean a struct field.
    base = vars(root).get(_PATH) if hasattr(root, "__dict__") else None
    if base is not None:
        return _marked(F.col(f"{base}.{path}"), f"{base}.{path}")
    out = root
    for part in path.split("."):
        out = out.getField(part)
    return out


def flatten_paths(root: Column, columns: Mapping[str, str]) -> list[Column]:
    """Named flat columns from dotted paths under ``root``."""
    return [at(root, path).alias(name) for name, path in columns.items()]


def flatten_block(root: Column, prefix: str, block: Mapping[str, str]) -> list[Column]:
    """One reusable block of paths applied under ``root``; names are ``prefix_suffix``."""
    return [at(root, path).alias(f"{prefix}_{suffix}") for suffix, path in block.items()]


def choice_label(root: Column, branches: Iterable[tuple[str, str]]) -> Column:
    """Label of the first present branch (an empty element counts), else NULL."""
    out = None
    for path, label in branches:
        present = at(root, path).isNotNull()
        out = F.when(present, F.lit(label)) if out is None else out.when(present, F.lit(label))
    return out


def choice_value(*values: Column) -> Column:
    """First non-NULL value across the branches of a choice."""
    return F.coalesce(*values)


def presence_flag(row: Column, element: Column) -> Column:
    """Whether an element exists, even empty; NULL only when ``row`` itself is NULL."""
    return F.when(row.isNotNull(), element.isNotNull())


def money_parts(money: Column, prefix: str, with_sign: bool = True) -> list[Column]:
    """Amount text value, currency and sign of an amount element; the sign is not applied."""
    out = [
        money.getField("Amt").getField("_VALUE").alias(prefix),
        money.getField("Amt").getField("_Ccy").alias(f"{prefix}_ccy"),
    ]
    if with_sign:
        out.append(money.getField("Sgn").alias(f"{prefix}_sign"))
    return out


def amount_parts(amount: Column, value_name: str, ccy_name: str) -> list[Column]:
    """Value and currency attribute of a bare amount element."""
    return [amount.getField("_VALUE").alias(value_name), amount.getField("_Ccy").alias(ccy_name)]


def typed_null_columns(columns: Mapping[str, DataType | str]) -> list[Column]:
    """Typed NULL columns that keep an output schema stable."""
    return [F.lit(None).cast(t).alias(name) for name, t in columns.items()]


def non_empty(values: Column) -> Column:
    """An array, or NULL when it is absent or empty."""
    return F.when(F.size(values) > 0, values)


def present_values(values: Column) -> Column:
    """The non-NULL entries of an array in order; NULL when none remain."""
    return non_empty(F.filter(values, lambda v: v.isNotNull()))


def array_pluck(values: Column, path: str) -> Column:
    """One field of each element, keeping order and NULL slots so siblings stay aligned."""
    return F.transform(values, lambda e: at(e, path))


def array_reshape(values: Column, fields: Mapping[str, str]) -> Column:
    """Each element as a flat struct of renamed fields; NULL when there are no elements."""
    return non_empty(F.transform(values, lambda e: F.struct(*[at(e, p).alias(n) for n, p in fields.items()])))


def first_element(values: Column) -> Column:
    """Element 0 of an array; NULL when the array is absent or empty."""
    return F.get(values, 0)


def element_count(values: Column) -> Column:
    """Number of elements; NULL when the array is absent or empty."""
    return F.when(F.size(values) > 0, F.size(values))


def audit_columns(ingested_at: Column, regulation: str | None = None) -> list[Column]:
    """Run-time stamps, and a constant regulation label for envelope tables."""
    cols = [ingested_at.alias("ingested_at"), F.current_timestamp().alias("silver_processed_at")]
    if regulation is not None:
        cols.append(F.lit(regulation).alias("regulation"))
    return cols
