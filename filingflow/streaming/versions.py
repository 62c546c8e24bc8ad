"""Running tables of a regime whose message schema changes its version.

Every row is judged by the schema version of its run.  Accepted rows go to the raw table,
typed by that version; a later version's new elements become columns that earlier rows
leave NULL.  Rejected rows go to the quarantine of the version, with a reason.  The first
run with another version tries the rows of the quarantine again: the accepted ones move to
the raw table, the others stay with their new reason.  A version may add elements and
change rules; one that gives an element another type needs a regime of its own, since a
column has one type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.schema_check import rejection_reason, valid_under
from ..plans.inputs import RegimeSettings
from ..sources.contract import contract_layout
from ..sources.rows import typed_parse
from .landing import NESTED, Landing
from .store import Store

VERDICTS = "file_path string, row_no long, xml string, valid boolean"


@dataclass(frozen=True)
class VersionedRows:
    """The raw table and the quarantine of one regime."""

    store: Store
    settings: RegimeSettings

    def _path(self, table: str) -> str:
        return self.store.table_path(f"{self.settings.table_prefix}{table}")

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.store.spark.read.options(mergeSchema="true", **NESTED).parquet(path)
        except AnalysisException:  # nothing has been written there yet
            return None

    def accepted(self) -> DataFrame | None:
        """file_path, row_no, schema_version and the typed ``row``, with the columns of all versions."""
        return self._read(self._path("versioned_raw"))

    def quarantined(self, version: int) -> DataFrame | None:
        """file_path, row_no, schema_version, reason and xml of the rows that the last run, by ``version``, left out."""
        return self._read(self._path(f"versioned_quarantine/{version}"))

    def _judge(self, rows: DataFrame, version: int, part: str) -> None:
        """Deal rows to both tables.  A part that is written again replaces itself, so repeated runs leave no doubles."""
        spark, settings = self.store.spark, self.settings
        tag, schema = settings.row_tag, settings.schema_text
        valid = valid_under(spark, F.col("xml"), settings.regime, tag, schema)
        verdicts = f"{self._path('verdicts')}/{version}/{part}"
        rows.select("file_path", "row_no", "xml", valid.alias("valid")).write.mode("overwrite").parquet(verdicts)
        judged = spark.read.schema(VERDICTS).parquet(verdicts).withColumn("schema_version", F.lit(version))
        row, _ = typed_parse(F.col("xml"), contract_layout(spark, settings.regime, tag, schema).row)
        accepted = judged.where("valid").select("file_path", "row_no", "schema_version", row.alias("row"))
        accepted.write.mode("overwrite").parquet(f"{self._path('versioned_raw')}/{version}-{part}")
        reason = rejection_reason(F.col("schema_version"), F.col("xml"), tag, {version: schema})
        rejected = judged.where("not valid").select("file_path", "row_no", "schema_version", reason.alias("reason"), "xml")
        rejected.write.mode("overwrite").parquet(f"{self._path('versioned_quarantine')}/{version}/{part}")

    def update(self, landing: Landing, version: int, previous: int | None = None) -> None:
        """One triggered run by ``version``, whose schema the settings hold.

        It takes the rows that landed since the last run.  After a change from ``previous``
        it first tries that version's quarantine again, once.
        """
        if previous is not None and self._read(f"{self._path('versioned_quarantine')}/{version}/again") is None:
            if (held := self.quarantined(previous)) is not None:
                self._judge(held, version, "again")
        arrived = landing.rows_stream(self.settings.regime).writeStream.foreachBatch(
            lambda batch, number: self._judge(batch, version, f"batch-{number}")
        )
        arrived = arrived.option("checkpointLocation", self.store.checkpoint_path(f"{self.settings.table_prefix}versioned_raw"))
        arrived.trigger(availableNow=True).start().awaitTermination()
