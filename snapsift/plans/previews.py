"""Preview a run from stored summaries when the previous backup is too large to retain or read."""

from pyspark.sql import DataFrame, SparkSession

from snapsift.errors import IncompleteStoreError
from snapsift.keys import SNAPSHOT_SCHEMA
from snapsift.operators import sketches
from snapsift.runtime.storage import Storage
from snapsift.sources.formats import Parquet

CODE_SPACE_FILE = "_CODE_SPACE"


def store_sketches(lines: DataFrame, path: str) -> None:
    """Write an independent sketch of at most 512 KB for each snapshot."""
    sketches.build_snapshot_sketches(lines).write.parquet(path)


def estimate_from_sketches(spark: SparkSession, *paths: str) -> DataFrame:
    """Estimate each day's new and removed lines from the sketches stored at one or more paths."""
    return sketches.estimate_changes(
        Parquet(f"{SNAPSHOT_SCHEMA}, sketch binary").read(spark, paths)
    )


def store_membership_summary(lines: DataFrame, path: str) -> None:
    """Write an approximate membership summary of a backup, using about two bytes per distinct line.

    The line codes are sorted so that Parquet v2 delta encoding stores only the small differences between them.
    The summary is a table, so it never has to fit in a single process's memory.
    """
    code_space = sketches.compute_code_space(lines)
    writer = sketches.compute_line_codes(lines, code_space).orderBy("code").write
    writer.option("parquet.writer.version", "v2").option(
        "parquet.enable.dictionary", "false"
    ).parquet(path)
    Storage(lines.sparkSession, path).create_whole(
        f"{path}/{CODE_SPACE_FILE}", str(code_space).encode()
    )


def preview_delta(lines: DataFrame, summary_path: str) -> DataFrame:
    """Return the lines absent from a membership summary, with their counts. Misses about one new line in 4,000."""
    spark = lines.sparkSession
    code_space = Storage(spark, summary_path).read(f"{summary_path}/{CODE_SPACE_FILE}")
    if code_space is None:
        raise IncompleteStoreError(f"no complete summary at {summary_path}")
    # Force a sort-merge join: the files are far smaller than the decoded table, so Spark would wrongly broadcast it.
    codes = Parquet("code bigint").read(spark, [summary_path]).hint("merge")
    return sketches.find_definitely_new_lines(lines, codes, int(code_space))
