"""A Parquet table with exactly-once streaming updates whose cost scales with batch size rather than table size."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.sources import files
from riskloom.sources.formats import read_parquet_dirs

PIECES_PER_MERGE = 16
_DAY_COLUMN = "stored_day"
_NULL_DAY_PARTITION = "none"


@dataclass(frozen=True)
class ManifestTable:
    """A date-partitioned table stored as immutable Parquet directories (pieces) tracked by a manifest.

    Each batch writes one piece per affected partition and then commits a manifest listing all current pieces. Readers
    use only the latest manifest, so an interrupted batch has no effect and a replayed batch is skipped. When a
    partition has ``PIECES_PER_MERGE`` pieces of one generation, they are compacted into one piece of the next. Pieces
    per partition and write amplification therefore grow only logarithmically with the partition's batch count.

    ``merge`` reduces rows from several pieces to one per key, for example by summing them or keeping the latest. It
    must give the same result however the rows are grouped. Without it, the table is append-only. ``dated_by`` names
    the column from which the partition date is derived. Without it, the table has a single partition.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    dated_by: str | None = None

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit one micro-batch, compacting partitions as needed."""
        spark = batch_df.sparkSession
        manifest_number, manifest = self._newest_manifest(spark)
        if batch_id == manifest["batch_id"]:
            # A replayed batch must still be computed for Spark to update the query's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        pieces_by_day, generation, written_dirs = (
            manifest["days"],
            0,
            self._write(batch_df),
        )
        while written_dirs:
            for day, piece_dir in written_dirs.items():
                pieces_by_day.setdefault(day, []).append(
                    {"folder": piece_dir, "generation": generation}
                )
            days_to_compact = [
                day for day in written_dirs if _needs_compaction(pieces_by_day[day])
            ]
            pieces = [
                pieces_by_day[day].pop()
                for day in days_to_compact
                for _ in range(PIECES_PER_MERGE)
            ]
            generation, written_dirs = generation + 1, (
                self._write(self._rows(spark, pieces)) if days_to_compact else {}
            )
        manifest_json = json.dumps({"batch_id": batch_id, "days": pieces_by_day})
        files.write_text_atomically(
            spark, self._manifest_path(manifest_number + 1), manifest_json
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        _, manifest = self._newest_manifest(spark)
        return self._rows(
            spark, [piece for pieces in manifest["days"].values() for piece in pieces]
        )

    def _rows(self, spark: SparkSession, pieces: list[dict]) -> DataFrame:
        df = read_parquet_dirs(
            spark, [f"{self.path}/{piece['folder']}" for piece in pieces], self.schema
        )
        return self.merge(df) if self.merge and len(pieces) > 1 else df

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` partitioned by day and return each new piece's relative path, keyed by day."""
        day = (
            col(self.dated_by).cast("date").cast("string")
            if self.dated_by
            else lit(None)
        )
        relative_dir = f"pieces/{uuid.uuid4().hex}"
        rows.withColumn(
            _DAY_COLUMN, coalesce(day, lit(_NULL_DAY_PARTITION))
        ).write.partitionBy(_DAY_COLUMN).parquet(f"{self.path}/{relative_dir}")
        partition_names = files.find(
            rows.sparkSession, f"{self.path}/{relative_dir}", f"{_DAY_COLUMN}=*"
        )
        return {
            name.removeprefix(f"{_DAY_COLUMN}="): f"{relative_dir}/{name}"
            for name in partition_names
        }

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/manifests/{number:012d}.json"

    def _newest_manifest(self, spark: SparkSession) -> tuple[int, dict]:
        """Return the number and contents of the latest manifest.

        Manifests are numbered consecutively from 1, so binary search finds the latest without a directory listing.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if number := bisect_left(range(1, upper_bound), True, key=is_missing):
            return number, json.loads(
                files.read_text(spark, self._manifest_path(number))
            )
        return 0, {"batch_id": None, "days": {}}


def _needs_compaction(pieces: list[dict]) -> bool:
    return (
        len(pieces) >= PIECES_PER_MERGE
        and pieces[-PIECES_PER_MERGE]["generation"] == pieces[-1]["generation"]
    )
