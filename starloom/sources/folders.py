"""Read folders as DataFrames: one row per file, or one row per chunk for files of any size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.storage import stage

# Columns that identify a block of consecutive chunks and order the blocks within a file.
BLOCK_KEY = ["file_name", "split", "block"]
# The most rows a window buffers in an in-memory array before switching to an external sorter.
_PIECES_PER_BLOCK = 4096
# Rows buffered for sorting take about twice the memory of their raw text.
_TASKS_PER_READ = 2


def read_folder(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    encoding: str | None = "UTF-8",
    null_if_not_utf8: bool = False,
) -> DataFrame:
    """Read a folder as one ``(file_id, file_name, content)`` row per file.

    ``file_id`` is a hash of the file's path. With ``encoding=None`` the content stays binary. A
    file in another encoding fails the job, unless ``null_if_not_utf8`` nulls its content for a CSV
    or JSON reader to reject. Each file is loaded as a single value and so must be under 2 GB; for
    larger files see :func:`read_pieces` and :mod:`starloom.sources.bulk`.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    content = F.col("content")
    if null_if_not_utf8:
        content = F.try_validate_utf8(content.cast("string"))
    elif encoding:
        content = F.decode(content, encoding)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        content.alias("content"),
    )


def read_splits(
    spark: SparkSession, path: str | list[str], separator: str | None
) -> DataFrame:
    """Read files as delimited chunks. Sort by ``split``, then ``serial``, to restore file order."""
    # A read with no input files has no metadata column to select.
    if not path:
        schema = (
            "file_name string, file_size long, split long, serial long, content string"
        )
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.text(path, lineSep=separator).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS content",
    )


def partition_into_blocks(
    chunks: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Assign each chunk to a ``block``, a short range within its split, and repartition by block.

    Hash partitioning whole splits could cause skew, whereas many small blocks spread evenly. The
    partition count scales with the input size, so the amount of data per task stays bounded.
    Pass the result of :func:`read_splits` as ``scan`` if ``chunks`` has since been shuffled.
    """
    num_scan_partitions = (
        (chunks if scan is None else scan).select().rdd.getNumPartitions()
    )
    blocks = chunks.withColumn("block", F.expr(f"serial DIV {_PIECES_PER_BLOCK}"))
    return blocks.repartition(max(num_scan_partitions * _TASKS_PER_READ, 1), *BLOCK_KEY)


def block_window() -> WindowSpec:
    """Return a window over the chunks of each block, in file order."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("serial")


def file_blocks_window() -> WindowSpec:
    """Return a window over the blocks of each file, in file order. Expects one row per block."""
    return Window.partitionBy("file_name").orderBy("split", "block")


def with_preceding_count(
    chunks: DataFrame, output_col: str, condition: Column, scan: DataFrame | None = None
) -> DataFrame:
    """Add the count of preceding chunks in the same file that satisfy ``condition``.

    The work is distributed with :func:`partition_into_blocks`.
    """
    preceding = block_window().rowsBetween(Window.unboundedPreceding, -1)
    chunks = stage(
        partition_into_blocks(chunks, scan).withColumn(
            output_col, F.count_if(condition).over(preceding)
        )
    )
    block_counts = chunks.groupBy(*BLOCK_KEY).agg(F.count_if(condition).alias("_own"))
    offset = F.sum("_own").over(file_blocks_window()) - F.col("_own")
    joined = chunks.join(stage(block_counts.withColumn("_shift", offset)), BLOCK_KEY)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "block", "_own", "_shift"
    )


def read_pieces(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read UTF-8 files as delimited chunks (lines by default): ``(file_name, piece_no, content)``.

    Files are split across tasks, so they can be any size. ``piece_no`` starts at 0 in each file:
    each task numbers its own chunks, offset by the row counts of the preceding splits. The chunks
    are staged first to keep the numbering stable.
    """
    chunks = stage(read_splits(spark, path, separator))
    splits = chunks.groupBy("file_name", "split").agg(
        F.count("*").alias("pieces"), F.max("serial").alias("last_serial")
    )
    last_piece_no = (
        F.sum("pieces").over(Window.partitionBy("file_name").orderBy("split")) - 1
    )
    offsets = stage(splits.withColumn("shift", last_piece_no - F.col("last_serial")))
    return chunks.join(offsets, ["file_name", "split"]).selectExpr(
        "file_name", "serial + shift AS piece_no", "content"
    )
