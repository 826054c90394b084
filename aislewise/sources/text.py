"""Read and write text files where line order matters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.scaling.limits import shuffle_partitions
from aislewise.scaling.numbering import number_presorted_rows

# Spark pads the number in a part file's name to five digits; more files would sort out of order.
_MAX_FILES = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory of files in name order, as ``(line_no, line)``.

    ``line_no`` is the zero-based position, regardless of how Spark splits and packs files into tasks.
    """
    splits = spark.read.text(path).selectExpr(
        "value as line",
        "_metadata.file_path as _file",
        "_metadata.file_block_start as _offset",
    )
    return number_presorted_rows(splits, ["_file", "_offset"], "line_no").select(
        "line_no", "line"
    )


def read_lines_unordered(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but only guarantee a unique ``line_no``, to avoid copying the text."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() line_no", "value line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` to a new directory that :func:`read_lines` reads back in order."""
    if shuffle_partitions(lines.sparkSession) > _MAX_FILES:
        partitioned = lines.repartitionByRange(_MAX_FILES, "line_no")
    else:
        partitioned = lines.repartitionByRange("line_no")
    sorted_lines = partitioned.sortWithinPartitions("line_no").select("line")
    sorted_lines.write.option("maxRecordsPerFile", 0).text(path)
