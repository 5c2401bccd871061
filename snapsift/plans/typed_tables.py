"""Conversion between typed tables and text: unload a table to backups, reload its lines, and load deltas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsift.functions.encoding import decode_fields, encode_row
from snapsift.functions.lines import DELIMITER, fields
from snapsift.keys import SNAPSHOT, Snapshot
from snapsift.layout import BACKUP_FOLDER, QUARANTINE_FOLDER, Area
from snapsift.operators.field_types import Field, parse_lines
from snapsift.runtime.manifests import collect_dates, create_manifest_df
from snapsift.runtime.scratch import interim_table
from snapsift.sources import folders
from snapsift.sources.backups import write_backups
from snapsift.sources.file_sizing import measure_volumes, expand_for_write
from snapsift.sources.formats import Parquet

QUARANTINE_FORMAT = Parquet("line string, reject_reason string")


def unload(
    history: DataFrame, area: Area, schema_name: str, table_name: str
) -> list[Snapshot]:
    """Write each ``snap_date`` of a typed table as a gzip text backup with a header, one line per row."""
    columns = [column for column in history.schema if column.name != "snap_date"]
    lines = history.select(
        "snap_date",
        F.lit(schema_name).alias("schema_name"),
        F.lit(table_name).alias("table_name"),
        encode_row(columns).alias("line"),
    )
    header = f"{DELIMITER.join(column.name for column in columns)}\n".encode()
    headers = {
        Snapshot(snap_date, schema_name, table_name): header
        for snap_date in collect_dates(history)
    }
    return write_backups(lines, headers, area)


def reload(lines: DataFrame, schema: StructType) -> DataFrame:
    """Decode the lines of an unloaded table or its deltas into rows with the table's ``schema``."""
    columns = [column for column in schema if column.name != "snap_date"]
    split_df = lines.select("snap_date", fields("line").alias("_values"))
    return split_df.select(
        "snap_date", *decode_fields(F.col("_values"), columns)
    ).select(schema.names)


@dataclass(frozen=True)
class TypedLoad:
    """Loads deltas into a typed table and quarantines invalid rows. Both outputs have one Parquet folder per day."""

    spark: SparkSession
    root: str
    columns: Sequence[Field]

    @property
    def table(self) -> Area:
        return Area(self.root, BACKUP_FOLDER)

    @property
    def quarantine(self) -> Area:
        return Area(self.root, QUARANTINE_FOLDER)

    def load(self, delta_counts: DataFrame, snapshot: Snapshot) -> bool:
        """Load a daily delta with columns ``line`` and ``copies``. Skip it and return False if already loaded.

        Each distinct line is parsed once. The table's marker is written last and acts as the commit for both folders.
        """
        if not folders.unsealed(self.spark, self.table, [snapshot]):
            return False
        is_valid = F.col("reject_reason").isNull()
        counts_df = delta_counts.select(
            *folders.snapshot_literals(snapshot), "line", "copies"
        )
        with interim_table(parse_lines(counts_df, self.columns), "parsed") as parsed_df:
            outputs = (
                (
                    parsed_df.where(~is_valid).select(
                        *counts_df.columns, "reject_reason"
                    ),
                    self.quarantine,
                ),
                (parsed_df.where(is_valid).drop("reject_reason"), self.table),
            )
            for df, area in outputs:
                expanded_df = expand_for_write(
                    df, measure_volumes(df, Snapshot, [snapshot])
                )
                folders.write_folders(expanded_df, area, [snapshot], self._format(area))
                folders.commit_folders(self.spark, area, {snapshot: b""})
        return True

    def read(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Read the loaded and quarantined rows, with ``line``, ``reject_reason`` and the typed columns."""
        rejected_df, valid_df = (
            folders.read_folders(self.spark, area, snapshots, self._format(area))
            for area in (self.quarantine, self.table)
        )
        return rejected_df.unionByName(valid_df, allowMissingColumns=True).drop(
            *SNAPSHOT
        )

    def _format(self, area: Area) -> Parquet:
        if area == self.quarantine:
            return QUARANTINE_FORMAT
        typed_df = parse_lines(
            create_manifest_df(self.spark, [], "line string"), self.columns
        ).drop("reject_reason")
        return Parquet(typed_df.schema.toDDL())
