"""Shared inputs of the named jobs: settings, parsed rows, raw rows, file headers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts import Layout, layout_for
from ..sources.envelope import parse_envelope
from ..sources.rows import parse_rows
from ..session import cut_lineage
from ..sources.tables import landing_listing, regime_settings, row_table, spread
from . import bronze


@dataclass(frozen=True)
class RegimeSettings:
    regime: str
    row_tag: str
    landing_path: str
    table_prefix: str
    enable_xsd_validation: bool = True
    enable_filename_regex: bool = True
    clean_source_mode: str = "OFF"
    clean_source_destination: str | None = None
    retention_days: int = 7
    silver_module: str | None = None
    # The message schema (XSD) of a regime without a built-in layout.
    schema_text: str | None = None


def load_settings(spark: SparkSession, source_dir: str) -> dict[str, RegimeSettings]:
    """Regime configuration by regime name (a small, fixed table)."""
    out = {}
    for row in regime_settings(spark, source_dir).collect():
        d = row.asDict()
        out[d["regime"]] = RegimeSettings(**{k: d.get(k) for k in RegimeSettings.__dataclass_fields__ if k in d})
    return out


def settings_for(spark: SparkSession, source_dir: str, regime: str) -> RegimeSettings:
    found = load_settings(spark, source_dir).get(regime)
    if found is None:
        layout = layout_for(regime)
        return RegimeSettings(regime, layout.row_tag if layout else "", "", regime.lower())
    return found


def layout(regime: str) -> Layout:
    found = layout_for(regime)
    if found is None:
        raise ValueError(f"no row layout is registered for regime {regime}")
    return found


def parsed_rows(
    spark: SparkSession, source_dir: str, regime: str, validate: bool = False, elements: Iterable[str] | None = None
) -> DataFrame:
    """Every row of a regime with its typed payload and verdicts (see ``parse_rows``).

    A job that reads few elements names them (dotted paths); the payload then need not hold others.

    Nothing is stored.  A job that filters or explodes parsed values selects the few
    columns it needs first and passes them through ``cut_lineage``, because the
    optimizer would otherwise run the parser again for the filter.
    """
    rows = spread(row_table(spark, source_dir, regime))
    return parse_rows(spark, rows, "xml", layout(regime), validate=validate, elements=elements)


def raw(
    spark: SparkSession,
    source_dir: str,
    regime: str,
    validate: bool | None = None,
    saved: bool = False,
    elements: Iterable[str] | None = None,
) -> DataFrame:
    """The regime's raw table computed from the landed tables; ``saved`` stores it for jobs that filter it.

    ``elements`` as in ``parsed_rows``.
    """
    if validate is None:
        validate = settings_for(spark, source_dir, regime).enable_xsd_validation
    rows = spread(row_table(spark, source_dir, regime))
    listing = landing_listing(spark, source_dir)
    table = bronze.raw_rows(spark, rows, listing, layout(regime), validate=validate, elements=elements)
    return cut_lineage(table) if saved else table


def headers(spark: SparkSession, source_dir: str, regime: str) -> DataFrame:
    """The regime's file header table computed from the listing."""
    settings = settings_for(spark, source_dir, regime)
    return bronze.file_headers(
        landing_listing(spark, source_dir, regime), layout(regime), settings.enable_filename_regex
    )


def envelopes(spark: SparkSession, source_dir: str, regime: str) -> DataFrame:
    """(file_path, env) with the typed envelope of each distinct listed file of a regime."""
    files = landing_listing(spark, source_dir, regime)
    return files.select("file_path", parse_envelope(F.col("header_xml"), layout(regime).envelope).alias("env"))
