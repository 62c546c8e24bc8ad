"""Accepted transactions passed on to the authorities of their branch countries, as new submission files."""

from __future__ import annotations

import re
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library
from ..sources.text_files import escaped, write_text_files
from .numbering import numbered

FILE_ROWS = 1000
_DECLARATION = re.compile(r"\A\s*<\?xml\s.*?\?>", re.DOTALL)


def routes(reports: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """(country, file_no, position, file_path, row_no): where each accepted report goes.

    ``reports`` has ``file_path``, ``row_no``, ``modified_at``, ``action`` (NEW or CXL), ``country``,
    ``transaction_id`` and ``executing_party``.  A new transaction goes to its country, a cancellation to
    every country that gets the transaction, whichever came first.  A report that arrived several
    times goes out once.  Each country's files hold ``file_rows`` rows in the order of
    arrival; only the last may hold fewer.
    """
    order = ["modified_at", "file_path", "row_no"]
    once = cut_lineage(reports.dropDuplicates(["file_path", "row_no"]))
    new = once.where("action = 'NEW' and country is not null")
    key = ["transaction_id", "executing_party"]
    # Stored, so that the join can split a transaction id with very many cancellations.
    told = cut_lineage(new.dropna(subset=key).groupBy(*key).agg(F.collect_set("country").alias("countries")))
    cancelled = once.where("action = 'CXL'").drop("country").join(told, key).withColumn("country", F.explode("countries"))
    sent = new.select("country", *order).unionByName(cancelled.select("country", *order))
    place = F.col("place")
    return numbered(sent, "country", order, "place").select(
        "country",
        (F.floor(place / file_rows) + 1).cast("int").alias("file_no"),
        (place % file_rows).cast("int").alias("position"),
        "file_path",
        "row_no",
    )


def _undeclared(text: str) -> str:
    """Declarations for the prefixes that a row uses but takes from outside itself."""
    used, declared = set(), {"xml", "xmlns"}

    def begin(name: str, attributes: dict[str, str]) -> None:
        declared.update(a.partition(":")[2] for a in attributes if a.startswith("xmlns:"))
        used.update(n.partition(":")[0] for n in (name, *attributes) if ":" in n)

    parser = expat.ParserCreate()
    parser.StartElementHandler = begin
    parser.Parse(text, True)
    return "".join(f' xmlns:{p}="urn:prefix:{p}"' for p in sorted(used - declared))


def embedded(text: str) -> str:
    """A row's text as part of a larger document."""
    text = _DECLARATION.sub("", text)
    if ":" in text and (missing := _undeclared(text)):
        text = re.sub(r"<[^\s<>/!?]+", lambda tag: tag[0] + missing, text, count=1)
    return text


def write_files(routed: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Write the routed rows below ``folder`` as ``country-<country>/<file_no>.xml``; (path, lines) of each file.

    ``texts`` has the ``xml`` of every (``file_path``, ``row_no``).
    """
    ship_library(routed.sparkSession)
    path = F.concat(F.lit("country-"), F.url_encode("country"), F.lit("/"), F.col("file_no").cast("string"), F.lit(".xml"))
    country = escaped(F.col("country"))
    head = F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<Submission><BizAppHeader><AppHdr><To><OrgId><CtryOfRes>'),
        country,
        F.lit("</CtryOfRes></OrgId></To><BizMsgIdr>"),
        F.concat_ws("-", country, "file_no"),
        F.lit("</BizMsgIdr><MsgDefIdr>auth.016.001.01</MsgDefIdr></AppHdr></BizAppHeader><Document><FinInstrmRptgTxRpt>"),
    )
    tail = F.lit("</FinInstrmRptgTxRpt></Document></Submission>")
    first = routed.where("position = 0")
    row_text = F.udf(embedded, "string", useArrow=True)("xml")
    rows = routed.join(texts.dropDuplicates(["file_path", "row_no"]), ["file_path", "row_no"])
    lines = rows.select(path.alias("path"), F.col("position").alias("place"), row_text.alias("text"))
    for place, text in ((-1, head), (2**31 - 1, tail)):
        lines = lines.unionByName(first.select(path.alias("path"), F.lit(place).alias("place"), text.alias("text")))
    return write_text_files(lines, folder)
