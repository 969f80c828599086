"""Read and write the partner CSV export: a header, then one row of strings per search box interaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.text import empty_to_null
from beaconframe.operators.conversion import quoted_column

# The export's header names, in file order.
EXPORT_COLUMNS = (
    "udid",
    "start_time",
    "selection_type",
    "entry_point",
    "final_result_list_backend_result_count",
    "final_result_list_contains_history",
    "selection_query_length",
    "selection_class",
    "selection_element",
    "selection_index",
    "total_signal_count",
    "selection_time",
    "final_result_list_show_time",
    "selection_source",
)
EXPORT_SCHEMA = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set lineSep explicitly; auto-detection would apply the first line's ending to all rows.
_MULTI_LINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}


def read_export_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory, resolving columns by header name.

    By default, each line is one row regardless of line endings or quotes, and large files are split
    across tasks. With ``multi_line``, quoted fields may contain line breaks, but each file is read by a
    single task and an unclosed quote pulls the following rows into its field.
    """
    cells = spark.read.options(**_reader_options(multi_line)).csv(path)
    return (_strip_line_endings(cells) if multi_line else cells).select(*EXPORT_COLUMNS)


def stream_export_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a directory of incoming CSV files as a stream, parsing them like ``read_export_csv``.

    A mismatched header fails the query. With ``multi_line``, so does a header that ends in CRLF.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA).options(
        **_reader_options(multi_line), recursiveFileLookup=True
    )
    return _strip_line_endings(reader.csv(path)) if multi_line else reader.csv(path)


def write_export_csv(cells: DataFrame, path: str, *partition_columns: str) -> None:
    """Write archived export rows as CSV files that round-trip exactly through a ``multi_line`` read."""
    # Double a row's trailing carriage return, since the reader strips one as part of the line ending.
    escaped_columns = _replace_trailing_cr(EXPORT_COLUMNS, "\r\r")
    writer = cells.select(*escaped_columns, *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.options(**CSV_DIALECT, quoteAll=True, lineSep="\n").csv(path)


def _reader_options(multi_line: bool) -> dict:
    return (
        CSV_DIALECT
        | {"enforceSchema": False}
        | (_MULTI_LINE_OPTIONS if multi_line else {})
    )


def _strip_line_endings(cells: DataFrame) -> DataFrame:
    """Strip the carriage return that CRLF endings leave in the last header name and each row's last field."""
    names = [*cells.columns[:-1], cells.columns[-1].removesuffix("\r")]
    return cells.toDF(*names).select(_replace_trailing_cr(names, ""))


def _replace_trailing_cr(names: Sequence[str], replacement: str) -> list[Column]:
    """Return column expressions that replace a trailing carriage return in each row's last non-empty field."""
    columns = list(map(quoted_column, names))

    def replace_in_column(index: int) -> Column:
        column = columns[index]
        remaining_text = F.concat_ws("", *columns[index + 1 :])
        replaced = empty_to_null(F.regexp_replace(column, r"\r\z", replacement))
        return (
            F.when(column.endswith("\r") & (remaining_text == ""), replaced)
            .otherwise(column)
            .alias(names[index])
        )

    return [replace_in_column(index) for index in range(len(names))]
