"""Size-tiered compaction: select which table parts to merge so that small updates never trigger a large rewrite."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snapsift.functions.paths import segment_from_end
from snapsift.runtime.storage import literal_path

FILE_BYTES = 128 << 20


def select_parts_to_compact(
    spark: SparkSession, base_path: str, parts: Sequence[str]
) -> tuple[list[str], int]:
    """Return the parts to compact and the target number of output files.

    Selects the oldest part that is no larger than all newer parts combined, plus those newer parts. This limits
    write amplification: a row is rewritten only when its part doubles, and remaining part sizes fall geometrically.
    """
    files = spark.read.format("binaryFile").load(
        [literal_path(f"{base_path}/{part}") for part in parts]
    )
    bytes_by_part = dict(
        files.groupBy(segment_from_end(F.col("path"), 2)).sum("length").collect()
    )
    sizes = [bytes_by_part.get(part, 0) for part in parts]
    start = next(
        (i for i in range(len(parts) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
        len(parts),
    )
    return list(parts[start:]), sum(sizes[start:]) // FILE_BYTES + 1
