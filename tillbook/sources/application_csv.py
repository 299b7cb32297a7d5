"""Read and write loan application CSV files, each with its own header.

Files are read as text and validated before parsing, because Spark's CSV reader silently repairs malformed quoting
and assumes one schema for all files. Lines are grouped into *blocks*: runs of consecutive lines processed by a single
task. Sorting by ``(block, file_name, line_no)`` gives the original file order.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    format_string,
    from_csv,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    spark_partition_id,
    struct,
    to_csv,
    transform,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillbook.functions.text import is_blank
from tillbook.operators.joins import is_broadcastable
from tillbook.operators.reshape import union_all, with_column_no_pushdown
from tillbook.operators.sizing import tasks_for_small_input
from tillbook.sources.files import uri_to_path
from tillbook.sources.scratch import materialize
from tillbook.sources.splits import FileSplit, splits_by_task

# Required columns for every file, and the default column order for lines without a ``header``.
HEADER = ("id", "application_date", "contracts")

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"

# Maximum number of files the driver opens to read headers. Above this, the executors scan for them instead.
MOST_FILES_TO_OPEN = 10_000

_HEADER_LINES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "file_name": pa.string(), "header_line": pa.binary()}
)
# Matches anything but Unicode whitespace. Python treats four more control characters as whitespace than ``is_blank``.
_NON_BLANK_PATTERN = re.compile(r"[\S\x1c-\x1f]")
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0+)?\z"
_CORRUPT_RECORD_COLUMN = "_misshapen_record"
_DIALECT = {
    "escape": '"',
    # This defaults to the NUL character, which the parser would then silently drop.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder. Each file split is one block, so no shuffle is needed."""
    text = spark.read.text(path)
    return _with_headers(
        _lines_from_scan(text), _parse_headers(_read_header_lines(text))
    )


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files with line breaks in quoted fields, like :func:`read_lines` but with one row per record.

    These files are not splittable, so each is read by one task. An unclosed quote consumes the records after it.
    """
    text = spark.read.text(path)
    headers = _parse_headers(_read_header_lines(text))

    def read_records(width: int, files: list[str]) -> DataFrame:
        reader = spark.read.options(
            multiLine=True, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **_DIALECT
        )
        scan = reader.csv(
            [uri_to_path(file) for file in files],
            f"{_text_schema(width)}, {_CORRUPT_RECORD_COLUMN} string",
        )
        return _numbered(
            _located(
                scan,
                coalesce(
                    _CORRUPT_RECORD_COLUMN, to_csv(struct(*scan.columns[:-1]), _DIALECT)
                ),
            )
        )

    files_by_width: dict[int, list[str]] = {}
    for width, file in headers.select(array_size("header"), "file_path").collect():
        files_by_width.setdefault(width, []).append(file)
    return _with_headers(
        union_all(
            [read_records(*group) for group in files_by_width.items()]
            or [_lines_from_scan(text)]
        ),
        headers,
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from existing and newly arriving files in a folder. See :func:`attach_batch_headers`."""
    stream = (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", files_per_batch)
        .text(input_dir)
    )
    return _located(stream, col("value"))


def attach_batch_headers(batch: DataFrame) -> DataFrame:
    """Attach file headers to a :func:`stream_lines` micro-batch. Lines from a table are returned unchanged."""
    if "block" not in batch.columns:
        return batch
    return _with_headers(batch, _parse_headers(_scan_header_lines(_numbered(batch))))


def lines_from_table(table: DataFrame) -> DataFrame:
    """Range-partition a table of unordered ``(file_name, line_no, line_text)`` rows into blocks."""
    partition_args = filter(None, [tasks_for_small_input(table)])
    return table.repartitionByRange(*partition_args, "file_name", "line_no").withColumn(
        "block", spark_partition_id()
    )


def column_names(lines: DataFrame) -> list[str]:
    """Return the union of all files' column names, in order of first appearance."""
    return (
        lines.schema["header"].metadata["columns"]
        if "header" in lines.columns
        else list(HEADER)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome``, the ``reason`` for rejected lines, and the parsed fields for loaded lines.

    Blank lines and header lines are skipped. Lines are rejected for malformed quoting, too many fields, or an ``id``
    that is not a 64-bit integer (``5.0`` is accepted). Missing trailing fields are null, and all fields except the id
    remain strings. The ``further`` array holds the values of the :func:`column_names` that are not in ``HEADER``.
    """
    text = col("line_text")
    columns = column_names(lines)
    header = col("header") if "header" in lines.columns else lit(list(HEADER))
    header_line = col("header_line") if "header" in lines.columns else ",".join(HEADER)
    max_delimiters = zeroifnull(array_size(header) - 1)
    is_well_formed = rlike(
        text,
        format_string(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,%d}}\z", max_delimiters
        ),
    )
    parsed = with_column_no_pushdown(
        lines,
        "_record",
        when(is_well_formed, from_csv(text, _text_schema(len(columns)), _DIALECT)),
    )
    record = col("_record")

    def get_field(name: str) -> Column:
        return get(
            _fields_to_array(record, len(columns)),
            array_position(header, name).cast("int") - 1,
        )

    parsed_id = regexp_extract(get_field("id"), _INTEGER_PATTERN, 1).try_cast("bigint")
    outcome = (
        when(parsed_id.isNotNull(), LOADED)
        .when(is_blank(text) | (text == header_line), SKIPPED)
        .otherwise(REJECTED)
    )
    reason = (
        when(record.isNotNull(), "id is no whole number")
        .when(
            text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "too many fields",
        )
        .otherwise("broken quoting")
    )
    fields = {
        name: when(col("outcome") == LOADED, get_field(name)) for name in HEADER
    } | {"id": parsed_id}
    extra_fields = array(
        *(get_field(name) for name in columns if name not in HEADER)
    ).cast("array<string>")
    return (
        parsed.withColumn("outcome", outcome)
        .withColumns(
            {
                "reason": when(col("outcome") == REJECTED, reason),
                **fields,
                "further": extra_fields,
            }
        )
        .drop("_record", "header", "header_line")
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write flat rows to a new folder of CSV files with headers, using the same dialect as the input files."""
    rows.write.options(header=True, **_DIALECT).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool
) -> DataFrame:
    """Read :func:`write_csv` output, failing on any mismatch. Each ``multiline`` file is read by a single task."""
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        mode="FAILFAST",
        **_DIALECT,
    )
    return reader.csv(path, schema)


def _read_header_lines(text: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``file_name`` and first non-blank line (``header_line``) of each file in a text scan.

    A scan cannot stop after the first line of each file, so the files are opened directly.
    """
    tasks = (
        splits_by_task(text) if len(text.inputFiles()) <= MOST_FILES_TO_OPEN else None
    )
    if tasks is None:
        return _scan_header_lines(_lines_from_scan(text))

    def read_header(split: FileSplit) -> dict:
        path = split.file_path
        header_line = split.first_line(
            lambda line: bool(_NON_BLANK_PATTERN.search(line.decode(errors="replace")))
        )
        return {
            "file_path": path,
            "file_name": unquote(path.rpartition("/")[2]),
            "header_line": header_line,
        }

    with ThreadPoolExecutor() as pool:
        header_rows = list(
            pool.map(
                read_header,
                (split for task in tasks for split in task if split.start == 0),
            )
        )
    headers = text.sparkSession.createDataFrame(
        pa.Table.from_pylist(header_rows, _HEADER_LINES_SCHEMA)
    )
    # The cast preserves the bytes, so a header that is not valid UTF-8 still matches its line in the file.
    return headers.filter(isnotnull("header_line")).withColumn(
        "header_line", col("header_line").cast("string")
    )


def _scan_header_lines(lines: DataFrame) -> DataFrame:
    """Find header lines like :func:`_read_header_lines`, but with a full scan of ``lines``."""
    header_line = min_by("line_text", "line_no").alias("header_line")
    candidates = lines.filter(
        (col("block.file_block_start") == 0) & ~is_blank(col("line_text"))
    )
    return materialize(
        candidates.groupBy("block.file_path", "file_name").agg(header_line)
    )


def _parse_headers(header_lines: DataFrame) -> DataFrame:
    """Parse each ``header_line`` into a ``header`` array of names, raising on missing or duplicate columns."""
    fields = regexp_extract_all(
        concat("header_line", lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    names = transform(
        fields, lambda field: regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    headers = header_lines.withColumn("header", names)

    missing = array_except(lit(list(HEADER)), "header").alias("missing")
    is_invalid = (array_size(missing) > 0) | (array_distinct("header") != col("header"))
    if (
        invalid := headers.filter(is_invalid)
        .select("file_path", missing)
        .orderBy("file_path")
        .first()
    ):
        problem = (
            f"lacks the column {', '.join(invalid.missing)}"
            if invalid.missing
            else "names a column twice"
        )
        raise ValueError(f"the header of {invalid.file_path} {problem}")
    return headers


def _with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    layouts = (
        headers.groupBy("header")
        .agg(F.min("file_name").alias("first_file"))
        .select("first_file", "header")
    )
    columns = list(
        dict.fromkeys(
            [
                *(name for _, names in sorted(layouts.collect()) for name in names),
                *HEADER,
            ]
        )
    )
    headers = headers.drop("file_name").withMetadata("header", {"columns": columns})
    lines = lines.withColumn("file_path", col("block.file_path"))
    if is_broadcastable(headers):
        return lines.join(broadcast(headers), "file_path", "left").drop("file_path")
    block_headers = (
        lines.select("file_path", "block")
        .distinct()
        .join(headers, "file_path")
        .drop("file_path")
    )
    return (
        lines.drop("file_path")
        .repartition("block")
        .join(block_headers, "block", "left")
    )


def _text_schema(width: int) -> str:
    return ", ".join(f"field_{position} string" for position in range(width))


def _fields_to_array(record: Column, width: int) -> Column:
    return array(*(record[f"field_{position}"] for position in range(width)))


def _located(scan: DataFrame, line_text: Column) -> DataFrame:
    # Spark returns a URI-encoded name. Escape literal plus signs so url_decode does not turn them into spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )
    block = struct(file_name, "_metadata.file_path", "_metadata.file_block_start")
    return scan.select(file_name, block.alias("block"), line_text.alias("line_text"))


def _lines_from_scan(text: DataFrame) -> DataFrame:
    return _numbered(_located(text, col("value")))


def _numbered(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_no", monotonically_increasing_id())
