"""Parse semicolon-delimited files into typed rows by header name, flagging and keeping malformed lines.

Each file's header determines its column positions. Files with the same header are read in a single
scan, as raw text lines, because malformed lines must be preserved verbatim.
"""

import codecs
import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfgraph.functions.text import parse_integer
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources import files
from shelfgraph.sources.dataset import FILES_PER_BATCH, file_stream_options
from shelfgraph.sources.schemas import (
    COLUMN_TO_HEADER,
    OPTIONAL_COLUMNS,
    HEADER_TO_COLUMN,
)

# The CSV parser fails the whole job if a line has more fields than maxColumns.
_MAX_CSV_COLUMNS = 1_000_000

_HEADERS_PER_BATCH = 16


class Layout(NamedTuple):
    """A file's column headers, in order."""

    headings: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType) -> "Layout":
        return cls(tuple(COLUMN_TO_HEADER[name] for name in schema.names))

    def position(self, column: str) -> int | None:
        """Return a schema column's field index if exactly one header matches it, ignoring ASCII case."""
        expected_header = COLUMN_TO_HEADER[column].lower().encode()
        matches = [
            i
            for i, header in enumerate(self.headings)
            if header.encode().lower() == expected_header
        ]
        return matches[0] if len(matches) == 1 else None

    def lacks(self, schema: StructType) -> list[str]:
        """Return the headers required by ``schema`` that are missing or duplicated."""
        required_cols = (name for name in schema.names if name not in OPTIONAL_COLUMNS)
        return [
            COLUMN_TO_HEADER[name]
            for name in required_cols
            if self.position(name) is None
        ]


@dataclass(frozen=True)
class Dialect:
    """CSV format options for delivered files; ``escape`` applies inside quoted fields."""

    separator: str = ";"
    quote: str = '"'
    escape: str = "\\"
    encoding: str = "UTF-8"

    def header(self, schema: StructType) -> str:
        """Build the header line for a file with the columns of ``schema``."""
        return self.separator.join(
            f"{self.quote}{COLUMN_TO_HEADER[name]}{self.quote}" for name in schema.names
        )

    def layout(self, header: str) -> Layout:
        escape = None if self.escape == self.quote else self.escape
        normalized_header = header.replace(self.separator, self.separator[0])
        reader = csv.reader(
            [normalized_header],
            delimiter=self.separator[0],
            quotechar=self.quote,
            escapechar=escape,
        )
        return Layout(tuple(next(reader)))


def _close_trailing_quote(line: Column, dialect: Dialect) -> Column:
    """Close a quote opened at the very end of a line, which the parser would treat as literal text."""
    quote = re.escape(dialect.quote)
    escape = re.escape(dialect.escape)
    quote_count = F.regexp_count(
        F.regexp_replace(line, f"{escape}[{escape}{quote}]", ""), F.lit(quote)
    )
    at_field_start = line.endswith(dialect.separator + dialect.quote) | (
        line == dialect.quote
    )
    return F.when(
        at_field_start & (quote_count % 2 == 1), F.concat(line, F.lit(dialect.quote))
    ).otherwise(line)


def _fields(layout: Layout, dialect: Dialect) -> Column:
    """Parse a line into positional string fields; ``misfit`` is set if the field count is wrong."""
    schema_ddl = (
        "".join(f"at_{position} string, " for position in range(len(layout.headings)))
        + "misfit string"
    )
    options = {
        "sep": dialect.separator,
        "quote": dialect.quote,
        "escape": dialect.escape,
        "maxColumns": str(_MAX_CSV_COLUMNS),
        "columnNameOfCorruptRecord": "misfit",
    }
    return F.from_csv(
        _close_trailing_quote(F.col("line_text"), dialect), schema_ddl, options
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    return (
        raw_value
        if field.dataType == StringType()
        else parse_integer(raw_value, field.dataType)
    )


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    dialect: Dialect = Dialect(),
    layout: Layout | None = None,
) -> DataFrame:
    """Parse ``line_text`` into the columns of ``schema`` and add a ``malformed`` flag.

    Empty, missing and unparseable fields become null. A line is malformed if it has an unparseable
    number or its field count differs from ``layout``, which defaults to the schema's layout.
    """
    layout = layout or Layout.of(schema)
    columns = []
    is_malformed = F.col("fields.misfit").isNotNull()
    for field in schema:
        position = layout.position(field.name)
        raw_value = (
            F.lit(None).cast("string")
            if position is None
            else F.col(f"fields.at_{position}")
        )
        columns.append((value := _cast_field(raw_value, field)).alias(field.name))
        is_malformed |= raw_value.isNotNull() & value.isNull()
    parsed_df = lines_df.withColumn("fields", _fields(layout, dialect))
    return parsed_df.select(
        *columns, is_malformed.alias("malformed"), *lines_df.columns
    )


class Delivery:
    """The delimited files with headers under ``paths``. ``layouts`` maps each layout to its files."""

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        dialect: Dialect = Dialect(),
    ) -> None:
        self._dialect = dialect
        self._text = spark.read.text(paths, recursiveFileLookup=True)
        self._files_by_header: dict[str, list[str]] = defaultdict(list)
        read_header = partial(files.first_line, spark, dialect.encoding)
        with ThreadPoolExecutor(_HEADERS_PER_BATCH) as pool:
            for file_path, header in pool.map(read_header, self._text.inputFiles()):
                if header is not None:
                    self._files_by_header[header].append(file_path)
        self.layouts: dict[Layout, list[str]] = defaultdict(list)
        for header, file_paths in self._files_by_header.items():
            self.layouts[dialect.layout(header)] += file_paths

    def read(
        self, schema: StructType, exclude_schema: StructType | None = None
    ) -> DataFrame:
        """Parse and materialize the files whose headers match ``schema`` but not ``exclude_schema``.

        Each row has the ``schema`` columns, ``malformed``, its source ``file`` and, if malformed, ``line_text``.
        """

        def matches_schema(header: str) -> bool:
            layout = self._dialect.layout(header)
            return not layout.lacks(schema) and (
                exclude_schema is None or bool(layout.lacks(exclude_schema))
            )

        matching_headers = list(filter(matches_schema, self._files_by_header))
        scans = (
            self._parsed(header, schema)
            for header in matching_headers or [self._dialect.header(schema)]
        )
        parsed_df = materialize(reduce(DataFrame.union, scans))
        data_df, headers_df = (
            parsed_df.filter(cond).drop("is_header")
            for cond in ("not is_header", "is_header")
        )
        # A scan cannot distinguish a file's header from later duplicates, which are malformed data lines.
        header_counts_df = headers_df.groupBy(*data_df.columns).count()
        duplicates_df = header_counts_df.selectExpr(
            *data_df.columns, "explode(array_repeat(0, int(count - 1))) as repeat"
        )
        return (
            data_df
            if duplicates_df.isEmpty()
            else data_df.union(duplicates_df.drop("repeat"))
        )

    def _parsed(self, header: str, schema: StructType) -> DataFrame:
        text_df = self._text
        file_path = F.col("_metadata.file_path")
        line = F.col("value")
        if list(self._files_by_header) != [header]:
            text_df = text_df.filter(
                file_path.isin(*self._files_by_header.get(header, []))
            )
        if codecs.lookup(self._dialect.encoding).name != "utf-8":
            line = F.decode(line.cast("binary"), self._dialect.encoding)
        lines_df = text_df.filter(F.trim("value") != "").select(
            file_path.alias("file"), line.alias("line_text")
        )
        parsed_df = parse_lines(
            lines_df, schema, self._dialect, self._dialect.layout(header)
        )
        is_header = F.make_valid_utf8("line_text") == header
        malformed_text = F.when(F.col("malformed"), F.col("line_text"))
        return parsed_df.withColumns(
            {"is_header": is_header, "line_text": malformed_text}
        )


def read_delivery(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Validate that every non-empty file has the required headers, then call :meth:`Delivery.read`."""
    delivery = Delivery(spark, paths, dialect)
    for layout, file_paths in delivery.layouts.items():
        if missing := layout.lacks(schema):
            raise ValueError(
                f"{file_paths[0]} needs one each of the headings {missing}, but has {list(layout.headings)}"
            )
    return delivery.read(schema)


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the glob-escaped ``path`` of each new file without reading its content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(**file_stream_options(files_per_batch))
    )
    files_df = reader.option("recursiveFileLookup", True).load(folder)
    return files_df.select(
        F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("path")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns that still use the source headers to match ``schema``.

    Missing columns and values that cannot be cast become null.
    """
    renamed_df = df.withColumnsRenamed(HEADER_TO_COLUMN)
    missing_cols = {
        name: F.lit(None) for name in schema.names if name not in renamed_df.columns
    }
    return renamed_df.withColumns(missing_cols).select(
        *(
            _cast_field(F.col(field.name).cast("string"), field).alias(field.name)
            for field in schema
        )
    )
