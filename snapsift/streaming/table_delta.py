"""Incrementally publish a table's delta while the current backup's files are still arriving."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapsift.functions.lines import stored_size
from snapsift.layout import MARKER_FILE
from snapsift.operators.compare import count_copies, union_sides
from snapsift.operators.skew import expand_copies
from snapsift.runtime.scratch import interim_table
from snapsift.runtime.storage import OwnFolder, Storage, literal_path
from snapsift.sources.backups import select_data_lines
from snapsift.sources.deltas import encode_count_marker
from snapsift.sources.file_sizing import MAX_TASK_BYTES
from snapsift.sources.formats import UNLIMITED_FILE_AGE
from snapsift.sources.stored_table import StoredTable
from snapsift.streaming.runner import add_batch, start_stream
from snapsift.streaming.texts import with_line_identity


class TableDeltaStream:
    """Appends the streamed ``(file_name, line)`` rows whose line is absent from the completed backup ``prev``.

    The first batch loads the previous backup's line identities into keyed state. Later batches look up only
    their own lines, so the previous backup is never reread, even after a restart.
    """

    def __init__(self, prev: DataFrame, path: str):
        self.spark = prev.sparkSession
        self.path = path
        self._output = StoredTable(self.spark, path, "file_name string, line string")
        self._prev = prev

    def _earlier_identities(self) -> DataFrame:
        """Stream the previous backup's line identities with no rate limit, so they all load in the first batch."""
        identities_path = f"{self.path}/earlier"
        with OwnFolder(self.spark, self.path, "_staging") as staging:
            if not staging.exists(identities_path):
                with_line_identity(select_data_lines(self._prev)).select(
                    "identity"
                ).write.parquet(staging.path)
                staging.move(staging.path, identities_path)
        reader = self.spark.readStream.schema("identity binary").option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.parquet(literal_path(identities_path))

    def start(
        self, file_rows_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        incoming_df = with_line_identity(select_data_lines(file_rows_df, "file_name"))
        identities_df = union_sides(
            self._earlier_identities(), incoming_df.select("identity")
        )
        new_identities_df = (
            identities_df.groupBy("identity")
            .agg(F.bool_and("is_curr").alias("is_new"))
            .where("is_new")
        )
        return start_stream(
            incoming_df.unionByName(new_identities_df, allowMissingColumns=True),
            self.path,
            self._append,
            trigger_interval,
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.bool_or("is_new").over(Window.partitionBy("identity"))
        flagged_df = count_copies(batch_df).select(
            "file_name", "line", "copies", is_new.alias("is_new")
        )
        with interim_table(
            flagged_df.where(F.col("is_new") & F.col("line").isNotNull()).drop(
                "is_new"
            ),
            "new",
        ) as new_lines_df:
            n_bytes = (
                new_lines_df.agg(F.sum(stored_size("line") * F.col("copies"))).first()[
                    0
                ]
                or 0
            )
            add_batch(
                self._output,
                expand_copies(new_lines_df, tasks=n_bytes // MAX_TASK_BYTES + 1),
                batch_id,
            )

    def finish(self) -> int:
        """Write or update the marker with the count of distinct new lines and return it. Call after the last batch."""
        n_new_keys = self.read().select("line").distinct().count()
        storage = Storage(self.spark, self.path)
        marker_path = f"{self.path}/{MARKER_FILE}"
        write_marker = (
            storage.write if storage.exists(marker_path) else storage.create_whole
        )
        write_marker(marker_path, encode_count_marker(n_new_keys))
        return n_new_keys

    def read(self) -> DataFrame:
        return self._output.read()
