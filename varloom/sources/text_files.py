"""Read and write text files as DataFrames of numbered lines.

A *lines table* has the columns `file_path`, `line_no` and `line`, with one row per file and
line number. All parsers take a lines table as input, whether read here or persisted earlier.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    when,
    xxhash64,
)

from varloom.operators.ordering import LINE_BLOCK
from varloom.operators.partitioning import get_shuffle_partitions
from varloom.sources.filesystem import Folder
from varloom.sources.workspace import materialize


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], directly_in: str | None = None
) -> DataFrame:
    """Read files, directories or glob patterns as a lines table, numbered from 1 in each file.

    Large files are read in parallel splits without copying their text. A first pass counts the
    lines per split; a line's number is its position in its split plus the line count of preceding
    splits. The files must not change while the DataFrame is in use. A zero-byte file produces one
    placeholder row with a null line, so it still appears in the result.

    If `directly_in` is set, the paths must be direct children of that directory, and `file_path`
    holds their base name. A partition directory written by `write_lines_per_file` is then treated
    as the file it represents.
    """
    prefix = f"{Folder(spark, directly_in).uri}/" if directly_in else ""

    def resolve_file_path(uri_col: str) -> Column:
        path = _normalize_path(uri_col, prefix)
        exported_name = regexp_extract(path, "^file_path=([^/]+)/part-[^/]*$", 1)
        return (
            when(exported_name != "", _percent_decode(exported_name))
            .otherwise(path)
            .alias("file_path")
        )

    raw_lines = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    indexed_lines = _pin_input_splits(
        raw_lines.selectExpr(
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    split_keys = ["part", "split_start"]
    split_sizes = indexed_lines.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    # The window has one row per split, so even a multi-terabyte file yields only thousands of rows.
    last_line_no = "sum(size) OVER (PARTITION BY file_path ORDER BY part, split_start)"
    split_offsets = split_sizes.select("*", resolve_file_path("part")).selectExpr(
        *split_keys, "file_path", f"{last_line_no} - last_id AS shift"
    )
    split_offsets = materialize(split_offsets, "splits")
    lines = indexed_lines.join(split_offsets, split_keys).selectExpr(
        "file_path", "row_id + shift AS line_no", "line"
    )

    input_files = spark.createDataFrame(
        pa.table({"uri": pa.array(raw_lines.inputFiles(), pa.string())})
    )
    empty_files = input_files.select(resolve_file_path("uri")).join(
        split_offsets, "file_path", "left_anti"
    )
    placeholders = empty_files.selectExpr(
        "file_path", "0L AS line_no", "string(NULL) AS line"
    )
    return lines.unionByName(materialize(placeholders, "empty-files"))


def _pin_input_splits(df: DataFrame) -> DataFrame:
    """Plan a scan once for all passes, so Spark cannot re-split the files if the cluster grows."""
    spark = df.sparkSession
    planned_rdd = df._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        planned_rdd, df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def _percent_decode(encoded: Column) -> Column:
    return try_url_decode(replace(encoded, lit("+"), lit("%2B")))


def _normalize_path(uri_col: str, prefix: str) -> Column:
    """Percent-decode a file URI and strip its directory prefix."""
    path = regexp_replace(_percent_decode(col(uri_col)), r"^(\w+):///", "$1:/")
    return substr(path, lit(len(prefix) + 1))


def list_folder(spark: SparkSession, folder: str, suffix: str = "") -> dict[str, int]:
    """Return the size of each file directly in `folder` that ends with `suffix` (case-sensitive).

    Spark skips files whose names start with '_' or '.', so any such match other than `_SUCCESS`
    raises a ValueError.
    """
    directory = Folder(spark, folder)
    if not directory.is_folder():
        raise FileNotFoundError(f"there is no folder {folder}")
    sizes = {
        name: size
        for name, size in directory.file_sizes().items()
        if name.endswith(suffix)
    }
    sizes.pop("_SUCCESS", None)
    if hidden_files := sorted(name for name in sizes if name.startswith(("_", "."))):
        raise ValueError(
            f"rename these files in {folder}, which Spark would skip: {hidden_files}"
        )
    return sizes


def read_files(spark: SparkSession, folder: str, names: Iterable[str]) -> DataFrame:
    """Read the named files in a directory as a lines table."""
    base_uri = Folder(spark, folder).uri
    return read_lines(
        spark, [glob_escape(f"{base_uri}/{name}") for name in names], directly_in=folder
    )


def read_folder(
    spark: SparkSession, folder: str, suffix: str = "", exported: bool = False
) -> DataFrame:
    """Read the files returned by `list_folder`, without listing subdirectories.

    If `exported` is set, partition directories exported by this library are also read as files.
    """
    names = list(list_folder(spark, folder, suffix))
    if exported:
        names += Folder(spark, folder).names(f"file_path=*{suffix}")
    return read_files(spark, folder, sorted(set(names)))


def read_vcf_folder(
    spark: SparkSession, folder: str, exported: bool = False
) -> DataFrame:
    """Read the `.vcf` files in a directory, non-recursively."""
    return read_folder(spark, folder, ".vcf", exported)


def read_table_folder(
    spark: SparkSession, folder: str, exported: bool = False
) -> DataFrame:
    """Read the flat tables in a directory, using each file name's stem as its `sample_id`."""
    return read_folder(spark, folder, exported=exported).withColumn(
        "sample_id", regexp_replace("file_path", r"\.[^.]*$", "")
    )


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def stage_lines(lines: DataFrame, label: str) -> tuple[DataFrame, int | None]:
    """Materialize a lines table and compute `blocks` for `write_lines_per_file` in the same pass.

    The block count is None if most rows fall beyond their file's first block or line numbers are
    sparse. Such a table needs sampled range partitioning to split evenly into few part files.
    """
    can_partition_by_block = (
        f"2 * count_if({LINE_BLOCK} > 0) <= count(*) AND max(line_no) <= count(*)"
    )
    blocks_expr = f"CASE WHEN {can_partition_by_block} THEN greatest(max({LINE_BLOCK}), 0) + 1 END AS blocks"
    observation = Observation()
    staged = materialize(lines.observe(observation, expr(blocks_expr)), label)
    return staged, observation.get["blocks"]


def write_lines_per_file(
    lines: DataFrame,
    folder: str,
    then_by: Sequence[str] = (),
    blocks: int | None = None,
) -> None:
    """Write a lines table as text, with one `file_path=<name>` partition directory per file.

    Lines are sorted by `line_no` (nulls first), then by the `then_by` columns. A typical file
    produces one part file. Large files are split at block boundaries and written by multiple tasks;
    reading the part files in name order preserves line order. `folder` must not already exist.

    Pass `blocks`, the number of blocks up to the maximum `line_no`, to avoid a sampling pass.
    """
    block_id = expr(f"greatest({LINE_BLOCK}, 0)")
    sorted_lines = _repartition_and_sort(
        lines, ["file_path", block_id], ["file_path", "line_no", *then_by], blocks
    )
    sorted_lines.select("file_path", "line").write.partitionBy("file_path").text(folder)


def write_lines(lines: DataFrame, folder: str, sort_cols: Sequence[str]) -> None:
    """Write the `line` column as text, sorted by `sort_cols` across part files in name order."""
    _repartition_and_sort(lines, sort_cols, sort_cols).select("line").write.text(folder)


def _repartition_and_sort(
    lines: DataFrame,
    partition_cols: Sequence[str | Column],
    sort_cols: Sequence[str],
    blocks: int | None = None,
) -> DataFrame:
    """Repartition lines by `partition_cols` and sort each partition by `sort_cols`.

    The default is range partitioning, which costs an extra scan to sample the boundaries. With
    `blocks`, `partition_cols` must be the file and block ID, and no sampling is needed: each file
    spans consecutive partitions, starting at one chosen by hashing its path.
    """
    # Spark pads part numbers to five digits; beyond that, file names would not sort in order.
    num_partitions = min(get_shuffle_partitions(lines.sparkSession), 100_000)
    if blocks is None or 2 * num_partitions > 100_000:
        return lines.repartitionByRange(
            num_partitions, *partition_cols
        ).sortWithinPartitions(*sort_cols)
    file_col, block_id = partition_cols
    # Doubling the partition count leaves room for the longest file after any starting partition.
    span = min(blocks, num_partitions)
    start_partition = pmod(xxhash64(file_col), lit(2 * num_partitions - span + 1))
    partition_id = start_partition + floor(block_id * span / blocks)
    return lines.repartitionById(
        2 * num_partitions, partition_id.cast("int")
    ).sortWithinPartitions(*sort_cols)
