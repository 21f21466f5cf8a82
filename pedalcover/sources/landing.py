"""Load landed CSV files, plain or in ZIP archives, into tables.

Files are divided into splits of bounded size so that many tasks can read one large file. Each split is
divided into records, which Spark parses and writes to the table without a shuffle. Corruption can appear
in an archive's final bytes, so archives are validated before any of their records are emitted: small ones in
memory, and large ones during extraction. Writes therefore never need to be rolled back. The extracted files
are deleted once the records have been written.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import (
    WrittenTable,
    materialize,
    measure,
    releasing_working_folders,
    get_table_size,
    new_working_folder,
    write_split,
)
from pedalcover.sources import file_tasks
from pedalcover.sources.csv_records import field_count_sql, parse_records
from pedalcover.sources.folders import Folder
from pedalcover.sources.schemas import Field

cloudpickle.register_pickle_by_value(file_tasks)

SPLIT_BYTES_SETTING = "spark.pedalcover.csvPieceBytes"
DEFAULT_SPLIT_BYTES = 32 * 1024 * 1024

FILE_NAME_SQL = "substring_index(file_path, '/', -1)"

_FILE_SCHEMA = "file_path string, uri string, bytes bigint, modified_ns bigint"

# A split is a byte range of an uncompressed file or, if start is null, an archive or one of its members.
# A range with null headers follows an unterminated quote.
_SPLIT_SCHEMA = (
    "file_path string, uri string, member_no int, member_name string, "
    "start bigint, bytes bigint, headers array<string>, error string"
)
_RECORD_LISTS_SCHEMA = (
    "file_path string, member_name string, member_no int, found_rows bigint, error string, "
    "header string, records array<string>"
)
_HEADER_FIELD_COUNTS_SQL = f"flatten(collect_set(sort_array(array_distinct(transform(headers, h -> {field_count_sql('h')})))))"
_FILES_PER_TASK = 500
_BYTES_PER_TASK = 128 << 20


def file_name_matches(pattern: str) -> Column:
    """Return a predicate that matches the base name of file_path against a glob pattern."""
    return F.expr(FILE_NAME_SQL).rlike(rf"\A{fnmatch.translate(pattern)}")


def list_files(spark: SparkSession, landing_dir: str, pattern: str = "*") -> DataFrame:
    """Recursively list files whose names match a glob pattern. file_path is relative to `landing_dir`.

    Executors list the folders at each depth in parallel. Unlike Spark's built-in sources, this includes empty files.
    """
    list_folder = partial(
        file_tasks.list_folder, root_uri=Folder(spark, landing_dir).uri.rstrip("/")
    )
    is_folder, files_by_level = "uri IS NULL", []
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    while True:
        entries = _run(folders, list_folder, _FILE_SCHEMA).where(
            F.expr(is_folder) | file_name_matches(pattern)
        )
        entries, metrics = measure(entries, folders=f"count_if({is_folder})")
        if not metrics["folders"]:
            return materialize(reduce(DataFrame.union, files_by_level, entries))
        if metrics["folders"] < get_table_size(entries).rows:
            files_by_level.append(entries.where(f"NOT {is_folder}"))
        folders = entries.where(is_folder).repartition(
            _compute_num_tasks(spark, metrics["folders"]), "file_path"
        )


class CsvLoader:
    """Load the files returned by list_files into a new folder. They must be all ZIP archives or all plain CSV.

    `records` holds the accepted records, mapped by header name, with file_path and member_name. Text is
    preserved exactly. Empty fields, missing columns and unparseable numbers become null. If `fields` is empty,
    records are only counted.

    A record is rejected if its field count differs from its header's or it is not valid UTF-8. If it has an
    unterminated quote at end of file, each of its lines is rejected, so the count reflects how much data was lost.
    A file is corrupt, and contributes no records, if its header is unreadable or it is an archive that cannot
    be read in full as UTF-8 text. A single record of 2 GiB or more fails the load.
    """

    def __init__(
        self,
        files: DataFrame,
        fields: Sequence[Field],
        archives: bool,
        folder: str | None = None,
        first_member_only: bool = False,
    ) -> None:
        self.spark = files.sparkSession
        self.files = materialize(files)
        self._piece_bytes = int(
            self.spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))
        )

        if archives:
            plan_splits = partial(
                file_tasks.plan_archive, piece_bytes=self._piece_bytes
            )
        else:
            plan_splits = partial(
                file_tasks.find_header, names=[field.header for field in fields]
            )
        splits, metrics = measure(
            _run(
                self.files.repartition(
                    _compute_num_tasks(self.spark, get_table_size(self.files).rows),
                    "file_path",
                ),
                plan_splits,
                _SPLIT_SCHEMA,
            ),
            total="coalesce(sum(bytes), 0)",
            largest="coalesce(max(bytes), 0)",
            members="count(member_no)",
            widths=_HEADER_FIELD_COUNTS_SQL,
        )
        self._widths = set(metrics["widths"])
        self._task_count = _compute_num_tasks(
            self.spark, get_table_size(splits).rows, metrics["total"], self._piece_bytes
        )
        folder = folder or new_working_folder(self.spark, "load")
        with releasing_working_folders(self.spark):
            if metrics["members"]:
                splits = self._unpack_members(splits)
            if metrics["largest"] > self._piece_bytes:
                splits = self._split_large(splits)

            read_records = partial(
                file_tasks.cut_records, first_member_only=first_member_only
            )
            parsed = parse_records(
                _run(self._spread(splits), read_records, _RECORD_LISTS_SCHEMA),
                fields,
                self._widths,
            )
            parsed = parsed.withColumn("record", F.expr("IF(is_record, NULL, record)"))
            records, audit = write_split(
                parsed if fields else parsed.where("NOT is_record"), "is_record", folder
            )
        self.records: WrittenTable = records.select(
            *(field.name for field in fields), "file_path", "member_name"
        )
        self._audit = audit.rows

    def rejected_records(self) -> DataFrame:
        """Return the raw text, source file and member of each rejected record, excluding corrupt files."""
        return self._audit.where("record IS NOT NULL").select(
            "file_path", "member_name", "record"
        )

    def damaged_files(self) -> DataFrame:
        """Return the file_path and error of each corrupt file."""
        return (
            self._audit.where("error IS NOT NULL")
            .groupBy("file_path")
            .agg(*aliased_exprs(error="min(error)"))
        )

    def manifest(self) -> DataFrame:
        """Return one row per file with a readable flag and its member and record counts (zero if unreadable)."""
        accepted_count_sql = "sum(coalesce(found_rows, 0) - int(record IS NOT NULL))"
        counts = {
            "csv_members": "count(DISTINCT member_no)",
            "accepted_rows": accepted_count_sql,
            "rejected_rows": "count(record)",
            "first_member_rows": f"{accepted_count_sql} FILTER (WHERE member_no = 0)",
        }
        readable_counts = {
            name: f"IF(count(error) = 0, coalesce({expr}, 0), 0)"
            for name, expr in counts.items()
        }
        return (
            self._audit.unionByName(self.files, allowMissingColumns=True)
            .groupBy("file_path")
            .agg(*aliased_exprs(readable="count(error) = 0", **readable_counts))
        )

    def _spread(self, splits: DataFrame) -> DataFrame:
        partition_cols = ("file_path", "member_no", "start")
        return splits.repartition(
            self._task_count, *partition_cols
        ).sortWithinPartitions(*partition_cols)

    def _unpack_members(self, splits: DataFrame) -> DataFrame:
        """Extract the members of large archives to uncompressed files. Keep only error rows for corrupt archives."""
        scratch_uri = Folder(self.spark, new_working_folder(self.spark, "unpacked")).uri
        unpack = partial(file_tasks.unpack_member, scratch_uri=scratch_uri)
        members = self._spread(splits.where("member_no IS NOT NULL"))
        unpacked, metrics = measure(
            _run(members, unpack, _SPLIT_SCHEMA), widths=_HEADER_FIELD_COUNTS_SQL
        )
        self._widths.update(metrics["widths"])
        corrupt_members = unpacked.where("error IS NOT NULL")
        valid_members = lookup_join(
            unpacked, corrupt_members, ["file_path"], how="anti"
        )
        return (
            splits.where("member_no IS NULL")
            .union(corrupt_members)
            .union(valid_members)
        )

    def _split_large(self, splits: DataFrame) -> DataFrame:
        """Split large uncompressed files at record boundaries, ignoring line breaks inside quotes.

        Whether a block starts inside quotes depends on all preceding bytes, so blocks are scanned
        in parallel under both assumptions. Each block preserves, toggles or resets the quote state,
        and a window over one row per block resolves the actual state. For this two-pass approach,
        see Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019).

        Blocks after an unterminated quote remain separate splits, so no single task reads the rest of the file.
        """
        split_bytes = self._piece_bytes
        is_large = F.expr(f"bytes > {split_bytes} AND start IS NOT NULL")
        blocks = (
            splits.where(is_large)
            .withColumn("bytes", F.expr("start + bytes"))
            .withColumn(
                "start", F.expr(f"explode(sequence(start, bytes - 1, {split_bytes}L))")
            )
            .withColumn("stop", F.expr(f"least(start + {split_bytes}, bytes)"))
        )
        scanned_blocks = _run(
            self._spread(blocks),
            file_tasks.probe_block,
            f"{_SPLIT_SCHEMA}, start_if_quoted bigint, ends_quoted boolean, ends_quoted_if_quoted boolean",
        )

        block_window = Window.partitionBy("uri").orderBy("start")
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        toggle_count = F.count_if(
            F.expr("ends_quoted AND NOT ends_quoted_if_quoted")
        ).over(preceding_window)
        reset_state = F.expr(
            "IF(ends_quoted = ends_quoted_if_quoted, int(ends_quoted) + flips, NULL)"
        )
        quote_state = F.coalesce(
            F.last(reset_state, ignorenulls=True).over(preceding_window), F.lit(0)
        ) + F.col("flips")
        record_start = F.when(quote_state % 2 == 1, F.col("start_if_quoted")).otherwise(
            F.col("start")
        )
        ranges = (
            scanned_blocks.withColumn("flips", toggle_count)
            .withColumn("record_start", record_start)
            .withColumn(
                "left_open",
                F.col("start") > F.max("record_start").over(Window.partitionBy("uri")),
            )
            .withColumn("headers", F.expr("IF(left_open, NULL, headers)"))
            .withColumn("start", F.expr("IF(left_open, start, record_start)"))
            .where("start IS NOT NULL")
            .withColumn(
                "bytes",
                F.coalesce(F.lead("start").over(block_window), "bytes")
                - F.col("start"),
            )
        )
        return materialize(ranges.select(splits.columns).union(splits.where(~is_large)))


def _compute_num_tasks(
    spark: SparkSession,
    num_files: int,
    total_bytes: int = 0,
    piece_bytes: int = DEFAULT_SPLIT_BYTES,
) -> int:
    """Scale the task count with input size, exceeding the default parallelism only to limit the input per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        1 + num_files // 16 + 4 * (total_bytes // piece_bytes),
    )
    return max(
        parallelism, num_files // _FILES_PER_TASK + total_bytes // _BYTES_PER_TASK
    )


def _run(tasks: DataFrame, handle: file_tasks.Handler, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    process_batches = partial(
        file_tasks.run_tasks, handle=handle, schema=to_arrow_schema(schema)
    )
    return tasks.mapInArrow(process_batches, schema)
