"""Text normalization and strict integer parsing."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _normalize_nfc(text: Column) -> Column:
    """Apply Unicode NFC once per distinct value in a batch; only text with code points >= U+0300 can change."""

    @F.arrow_udf("string")
    def nfc(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return F.coalesce(nfc(F.when(text.rlike(r"[^\x00-\u02ff]"), text)), text)


def normalize_text(text: Column) -> Column:
    """Normalize Unicode form, case and whitespace; return null for blank text."""
    collapsed = F.trim(F.regexp_replace(F.upper(_normalize_nfc(text)), r"\s+", " "))
    return F.when(text.rlike(r"\S"), collapsed)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; return null if malformed or out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))
