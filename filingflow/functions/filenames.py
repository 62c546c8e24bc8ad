"""Fields carried by submission file names, and the reporting dates derived from them.

All functions are built-in Spark expressions.  A pattern that does not match
gives NULL, never an empty string; a switched-off setting gives typed NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# EMIR batch names hold <batch index><batch size>-<version> and a report day as
# -<year><month><day>_.
BATCH_PATTERN = r"(\d{3})(\d{3})-(\d)"
BATCH_PARTS = ("batch_index", "batch_size", "file_version")
REPORT_DAY_PATTERN = r"-(\d\d)(\d\d)(\d\d)_"
# MiFIR client names: <client digits>_<yyyyMMddHHmmss>_<sequence>_...
CLIENT_PATTERN = r"^(\d+)_"
CLIENT_TIME_PATTERN = r"^\d+_(\d{14})_"
CLIENT_SEQUENCE_PATTERN = r"^\d+_\d{14}_(\d+)_"


def _match(text: Column, pattern: str, group: int = 0) -> Column:
    """The first match (or group) of ``pattern`` in ``text``; NULL when absent."""
    found = F.regexp_extract(text, pattern, group)
    return F.when(found != "", found)


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def batch_filename_fields(file_name: Column, enabled: bool = True) -> dict[str, Column]:
    """Batch index, size, version and report date (YY-MM-DD text) of an EMIR file name."""
    if not enabled:
        return {name: _null("string") for name in (*BATCH_PARTS, "esma_date_str")}
    fields = {name: _match(file_name, BATCH_PATTERN, group) for group, name in enumerate(BATCH_PARTS, 1)}
    year, month, day = (_match(file_name, REPORT_DAY_PATTERN, group) for group in (1, 2, 3))
    return fields | {"esma_date_str": F.concat(year, F.lit("-"), month, F.lit("-"), day)}


def to_int(text: Column) -> Column:
    """Text to integer; NULL when it is not one."""
    return text.try_cast("int")


def client_filename_fields(file_name: Column, enabled: bool = True) -> dict[str, Column]:
    """Client id, file timestamp (text and UTC value) and sequence of a MiFIR file name."""
    if not enabled:
        return {
            "client_id_from_filename": _null("string"),
            "filename_timestamp": _null("string"),
            "filename_timestamp_parsed": _null("timestamp"),
            "filename_sequence": _null("int"),
        }
    stamp = _match(file_name, CLIENT_TIME_PATTERN, 1)
    return {
        "client_id_from_filename": _match(file_name, CLIENT_PATTERN, 1),
        "filename_timestamp": stamp,
        "filename_timestamp_parsed": F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
        "filename_sequence": to_int(_match(file_name, CLIENT_SEQUENCE_PATTERN, 1)),
    }


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_timestamp(text: Column) -> Column:
    """ISO-8601 text to an instant; text without an offset is read as UTC."""
    trimmed = F.trim(text)
    has_zone = trimmed.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.when(has_zone, trimmed.try_cast("timestamp")).otherwise(
        F.concat(trimmed, F.lit("Z")).try_cast("timestamp")
    )


def emir_envelope_reporting_date(esma_date_str: Column, modified_at: Column) -> Column:
    """Envelope reporting date: '20' + the file-name date when valid, else the UTC modification date."""
    named = F.try_to_date(F.concat(F.lit("20"), esma_date_str), "yyyy-MM-dd")
    return F.coalesce(named, utc_date(modified_at))


def emir_row_reporting_date(modified_at: Column) -> Column:
    """Row-table reporting date: always the UTC date the file was modified."""
    return utc_date(modified_at)


def mifir_reporting_date(filename_timestamp_parsed: Column, modified_at: Column) -> Column:
    """UTC date of the file-name timestamp, else the UTC modification date."""
    return F.coalesce(utc_date(filename_timestamp_parsed), utc_date(modified_at))
