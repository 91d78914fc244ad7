"""Read semicolon-delimited CSV files of any size with Spark's built-in parser, splitting large files across tasks."""

import csv
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bannerlake.files import HadoopFileSystem, get_input_paths, list_files, literally
from bannerlake.functions.csv_text import fields, extract_first_record, get_field
from bannerlake.operators.joins import union_all
from bannerlake.sizing import TEXT_EXPANSION_FACTOR, size_tasks_for
from bannerlake.sources.csv_blocks import (
    can_parse_line_by_line,
    assemble_records,
    read_lines,
)
from bannerlake.sources.headers import align_columns, match_headers
from bannerlake.tables import Table
from bannerlake.workspace import run_concurrently

# CSV dialect of the exports: a header row, semicolon delimiters, and quotes escaped by doubling.
DIALECT = {"header": True, "sep": ";", "quote": '"', "escape": '"'}
# Files up to this size are not worth the extra pass needed to split them across tasks.
WHOLE_FILE_BYTES = 32 << 20
_TYPICAL_HEADER_BYTES = 4096


@dataclass(frozen=True)
class CsvHints:
    """Guarantees about CSV feeds that let the reader skip work. The defaults assume nothing.

    Large files are scanned for multiline fields before being split across tasks, unless their table
    is listed in `single_line`. Grouping a feed's files by header requires reading the start
    of each; `one_header` skips this step, and a file with a different header then fails the scan.
    """

    single_line: tuple[str, ...] = ()
    one_header: bool = False


DEFAULT_CSV_HINTS = CsvHints()


def read_header_records(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the raw first record of each file, or "" if it has none. Only the start of each file is read."""
    fs = HadoopFileSystem(spark)

    def read_header(path: str, num_bytes: int = _TYPICAL_HEADER_BYTES) -> str:
        prefix = fs.first_bytes(path, num_bytes)
        record, is_complete = extract_first_record(
            prefix.decode("utf-8-sig", "replace")
        )
        return (
            record
            if is_complete or len(prefix) < num_bytes
            else read_header(path, 16 * num_bytes)
        )

    return run_concurrently(spark, read_header, paths)


def _find_splittable_files(
    spark: SparkSession, paths: list[str], header: str
) -> dict[str, list[str]]:
    """Return the large, uncompressed files with this header, grouped by line ending (LF or CRLF only)."""
    fs = HadoopFileSystem(spark)

    def detect_line_end(path: str) -> str | None:
        if fs.size(path) <= WHOLE_FILE_BYTES or fs.is_compressed(path):
            return None
        match = re.match(
            rb"[^\r\n]*+(\r?\n)",
            fs.first_bytes(path, len(header.encode()) + _TYPICAL_HEADER_BYTES),
        )
        return (
            match[1].decode()
            if match and read_header_records(spark, [path]) == [header]
            else None
        )

    paths_by_line_end = defaultdict(list)
    for path, line_end in zip(paths, run_concurrently(spark, detect_line_end, paths)):
        paths_by_line_end[line_end].append(path)
    paths_by_line_end.pop(None, None)
    return paths_by_line_end


def _scan(
    spark: SparkSession, paths: list[str], schema: StructType, multi_line: bool
) -> DataFrame:
    options = DIALECT | {"multiLine": multi_line, "enforceSchema": False}
    return spark.read.schema(schema).csv(list(map(literally, paths)), **options)


def _scan_in_blocks(
    spark: SparkSession, paths: list[str], schema: StructType, line_end: str
) -> DataFrame:
    """Read files that may contain multiline fields in blocks, so that no task reads an entire file."""
    lines_df = read_lines(spark, paths, line_end)
    if can_parse_line_by_line(lines_df):
        return _scan(spark, paths, schema, multi_line=False)
    record = F.col("text")
    regex_parsed = F.struct(
        *(
            get_field(fields(record), F.lit(i)).alias(name)
            for i, name in enumerate(schema.names)
        )
    )
    # `from_csv` would treat U+FFFF as the end of the record.
    row = F.when(record.contains("\uffff"), regex_parsed).otherwise(
        F.from_csv(record, schema.toDDL(), DIALECT)
    )
    return assemble_records(lines_df).select(F.inline(F.array(row)))


def read_csv_files(
    spark: SparkSession,
    paths: list[str],
    table: Table,
    shape: CsvHints = DEFAULT_CSV_HINTS,
) -> DataFrame:
    """Read CSV files or directories as string columns, mapping each file to the table's columns by its own header."""
    file_paths = get_input_paths(list_files(spark, paths))
    size_tasks_for(
        spark,
        *paths,
        expansion=(
            1
            if any(map(HadoopFileSystem(spark).is_compressed, file_paths))
            else TEXT_EXPANSION_FACTOR
        ),
    )
    paths_by_header = defaultdict(list)
    for path, header in zip(
        file_paths,
        read_header_records(spark, file_paths[:1] if shape.one_header else file_paths),
    ):
        paths_by_header[header].append(path)
    paths_by_header.pop("", None)

    def read_file_group(header: str, group_paths: list[str]) -> DataFrame:
        # Parse the header here: if Spark inferred it, it would expand each path as a glob a second time.
        column_names = next(csv.reader([header], delimiter=DIALECT["sep"]))
        match_headers(column_names, table)
        schema = StructType([StructField(name, StringType()) for name in column_names])
        multi_line = table.name not in shape.single_line
        splittable_files = (
            _find_splittable_files(spark, paths_by_header.get(header, []), header)
            if multi_line
            else {}
        )
        if not splittable_files:
            return align_columns(_scan(spark, group_paths, schema, multi_line), table)
        dfs = [
            _scan_in_blocks(spark, group, schema, line_end)
            for line_end, group in splittable_files.items()
        ]
        if remaining_paths := sorted(
            set(paths_by_header[header]).difference(*splittable_files.values())
        ):
            dfs.append(_scan(spark, remaining_paths, schema, multi_line))
        return union_all(align_columns(df, table) for df in dfs)

    if len(paths_by_header) <= 1:
        return read_file_group(next(iter(paths_by_header), ""), paths)
    return union_all(
        read_file_group(header, group_paths)
        for header, group_paths in paths_by_header.items()
    )


def read_csv_feed(
    spark: SparkSession, path: str, table: Table, shape: CsvHints = DEFAULT_CSV_HINTS
) -> DataFrame:
    """Read a feed as string columns from a single CSV file or directory."""
    return read_csv_files(spark, [path], table, shape)
