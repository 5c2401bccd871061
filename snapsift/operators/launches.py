"""Resolve default dates and input/output paths for job launch requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.functions.dates import snap_id
from snapsift.functions.paths import (
    bucket_and_prefix,
    fill_template,
    strip_trailing_slashes,
)
from snapsift.layout import BACKUP_FOLDER, DELTA_FOLDER, DUMP_FOLDER, DUPLICATE_FOLDER


def with_default_ids(requests: DataFrame) -> DataFrame:
    """Default a null ``curr_id`` to the ``submitted_at`` date and a null ``prev_id`` to the day before submission."""
    submitted_date = F.col("submitted_at").cast("date")
    return requests.withColumns(
        {
            "prev_id": F.coalesce("prev_id", snap_id(F.date_sub(submitted_date, 1))),
            "curr_id": F.coalesce("curr_id", snap_id(submitted_date)),
        }
    )


def _folder(root_column: str, template: str, date_id_column: str) -> Column:
    return fill_template(
        "{root}/" + template,
        root=strip_trailing_slashes(F.col(root_column)),
        date=F.col(date_id_column),
        schema=F.col("schema_name"),
        table=F.col("table_name"),
    )


def resolve_locations(requests: DataFrame) -> DataFrame:
    """Resolve each request's six input and output paths, plus the delta's bucket and prefix."""
    delta_path = _folder("output_root", f"{DELTA_FOLDER}/", "curr_id")
    bucket, prefix = bucket_and_prefix(delta_path)
    return with_default_ids(requests).select(
        "request_id",
        _folder("input_root", f"{BACKUP_FOLDER}/", "prev_id").alias("prev_path"),
        _folder("input_root", f"{BACKUP_FOLDER}/", "curr_id").alias("curr_path"),
        _folder("input_root", f"{DUMP_FOLDER}/", "prev_id").alias("prev_dump_path"),
        _folder("input_root", f"{DUMP_FOLDER}/", "curr_id").alias("curr_dump_path"),
        delta_path.alias("delta_path"),
        F.when(
            F.col("dup_root") != "", _folder("dup_root", DUPLICATE_FOLDER, "curr_id")
        ).alias("dup_path"),
        bucket.alias("delta_bucket"),
        prefix.alias("delta_prefix"),
    )
