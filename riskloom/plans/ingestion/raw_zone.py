"""Raw zone storage, where the latest delivery of a file supersedes earlier ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import LookupTable
from riskloom.operators.lines import DELIVERY_KEYS, FILE_KEYS
from riskloom.runtime import run_concurrently
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources import files
from riskloom.sources.formats import read_parquet_dirs
from riskloom.sources.versions import list_versions, is_published, publishing

_SNAPSHOT_MARKER = "_SNAPSHOT"
_SCHEMAS = {
    "lines": TABLE_SCHEMAS["landed_lines"],
    "deliveries": "source string, file_name string, landed_at timestamp_ntz",
}


@dataclass(frozen=True)
class RawZone:
    """Append-only store of raw lines. Each merge publishes its new lines and a delivery manifest as one version.

    Merges are atomic, and their cost scales with the batch size. Reads return the lines of each file's latest
    delivery (merge-on-read). Call ``compact`` when many lines have been superseded.
    """

    spark: SparkSession
    path: str

    def merge(self, batch: DataFrame, deliveries: DataFrame | None = None) -> None:
        """Append ``batch``, skipping superseded and already stored lines. Pass its ``deliveries`` to avoid a scan."""
        current_deliveries = LookupTable(
            self._current_deliveries(batch if deliveries is None else deliveries),
            DELIVERY_KEYS,
        )
        new_count, replayed_count = current_deliveries.table.selectExpr(
            "count_if(NOT is_stored)", "count_if(is_stored)"
        ).first()
        lines = current_deliveries.join(batch, "left_semi")
        if replayed_count:
            # A stored delivery may be replayed, either in full or with lines missing from an earlier batch.
            existing_lines = LookupTable(
                current_deliveries.table.where("is_stored"), DELIVERY_KEYS
            ).join(self._stored("lines"), "left_semi")
            lines = lines.join(existing_lines, "line_id", "left_anti")
        if new_count or (replayed_count and not lines.isEmpty()):
            with publishing(self.spark, self.path) as version_dir:
                self._write(lines, current_deliveries.table, version_dir)

    def compact(self) -> None:
        """Rewrite the current lines as one snapshot. Earlier versions are no longer read and can be deleted."""
        with publishing(self.spark, self.path) as version_dir:
            self._write(self.read(), self._newest_deliveries(), version_dir)
            files.write_text(self.spark, f"{version_dir}/{_SNAPSHOT_MARKER}", "")

    def read(self) -> DataFrame:
        """Return the lines of each file's latest delivery."""
        return LookupTable(self._newest_deliveries(), DELIVERY_KEYS).join(
            self._stored("lines"), "left_semi"
        )

    def _newest_deliveries(self) -> DataFrame:
        return (
            self._stored("deliveries")
            .groupBy(*FILE_KEYS)
            .agg(F.max("landed_at").alias("landed_at"))
        )

    def _current_deliveries(self, batch: DataFrame) -> DataFrame:
        """Return the deliveries in ``batch`` that are not superseded, with an ``is_stored`` flag for existing ones."""
        stored = self._stored("deliveries").withColumnRenamed("landed_at", "stored_at")
        return (
            batch.select(*DELIVERY_KEYS)
            .unionByName(stored, allowMissingColumns=True)
            .groupBy(*FILE_KEYS)
            .agg(
                F.max("landed_at").alias("landed_at"),
                F.max("stored_at").alias("stored_at"),
            )
            .where("landed_at >= coalesce(stored_at, landed_at)")
            .selectExpr(*DELIVERY_KEYS, "landed_at <=> stored_at AS is_stored")
        )

    def _write(self, lines: DataFrame, deliveries: DataFrame, version_dir: str) -> None:
        writes = [
            lambda: lines.write.parquet(f"{version_dir}/lines"),
            lambda: deliveries.select(*DELIVERY_KEYS).write.parquet(
                f"{version_dir}/deliveries"
            ),
        ]
        run_concurrently(self.spark, writes)

    def _stored(self, table_name: str) -> DataFrame:
        """Read ``lines`` or ``deliveries`` from all published versions, starting at the latest snapshot if any."""
        paths = []
        for version_dir in reversed(list_versions(self.spark, self.path)):
            if is_published(self.spark, version_dir):
                paths.append(f"{version_dir}/{table_name}")
                if files.exists(self.spark, f"{version_dir}/{_SNAPSHOT_MARKER}"):
                    break
        return read_parquet_dirs(self.spark, paths, _SCHEMAS[table_name])
