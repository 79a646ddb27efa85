"""Explicit schemas for the input tables and the raw source files.

Schema inference is never used: a file whose book ids happen to be all digits would lose its leading
zeros.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

RATINGS = (
    StructType()
    .add("user_id", LongType())
    .add("isbn", StringType())
    .add("rating", IntegerType())
)

BOOKS = (
    StructType()
    .add("isbn", StringType())
    .add("title", StringType())
    .add("author", StringType())
    .add("pub_year", IntegerType())
    .add("publisher", StringType())
)

TARGET_LIST = StructType().add("user_id", LongType())

RATING_EVENTS = (
    StructType(list(RATINGS))
    .add("event_id", LongType())
    .add("op", StringType())
    .add("rated_at", TimestampNTZType())
    .add("received_at", TimestampNTZType())
)

BOOK_CHANGES = (
    StructType(list(BOOKS))
    .add("change_id", LongType())
    .add("op", StringType())
    .add("changed_at", TimestampNTZType())
)

ARCHIVED_LINES = (
    StructType()
    .add("file_id", LongType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

# Maps source file headers to normalized column names.
HEADER_TO_COLUMN = {
    "User-ID": "user_id",
    "ISBN": "isbn",
    "Book-Rating": "rating",
    "Book-Title": "title",
    "Book-Author": "author",
    "Pub-Year": "pub_year",
    "Publisher": "publisher",
}
COLUMN_TO_HEADER = {column: header for header, column in HEADER_TO_COLUMN.items()}

# Columns that may be missing from a source file.
OPTIONAL_COLUMNS = ("pub_year", "publisher")
