"""Text encoding and decoding. Malformed input yields null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.columns import Expression, as_column

_LITTLE_ENDIAN_BOM = b"\xff\xfe"
_BIG_ENDIAN_BOM = b"\xfe\xff"

# Matches well-formed UTF-16 stored as one character per byte: non-surrogate code units or high/low surrogate pairs.
# Possessive quantifiers avoid building a backtracking stack on large documents.
_BYTE = r"[\x00-\xFF]"
_PLAIN = r"[\x00-\xD7\xE0-\xFF]"
_HIGH = r"[\xD8-\xDB]"
_LOW = r"[\xDC-\xDF]"
_BIG_ENDIAN = rf"\xFE\xFF(?:{_PLAIN}{_BYTE}|{_HIGH}{_BYTE}{_LOW}{_BYTE})*+"
_LITTLE_ENDIAN = rf"(?!\xFE\xFF)(?:{_BYTE}{_PLAIN}|{_BYTE}{_HIGH}{_BYTE}{_LOW})*+"
_WELL_FORMED_UTF16 = rf"\A(?:{_BIG_ENDIAN}|{_LITTLE_ENDIAN})\z"


def decode_utf8(data: Expression) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def encode_utf16(text: Expression) -> Column:
    """Encode text as UTF-16LE with a byte order mark (BOM), the format used for archived documents."""
    return F.concat(F.lit(_LITTLE_ENDIAN_BOM), F.encode(as_column(text), "UTF-16LE"))


def decode_utf16(data: Expression) -> Column:
    """Decode well-formed UTF-16 using the BOM's byte order, defaulting to little-endian if there is no BOM."""
    data = as_column(data)
    prefix = F.substring(data, 1, 2)
    has_bom = (prefix == F.lit(_LITTLE_ENDIAN_BOM)) | (prefix == F.lit(_BIG_ENDIAN_BOM))
    return F.when(has_bom, F.decode(data, "UTF-16")).otherwise(
        F.decode(data, "UTF-16LE")
    )


def decode_exported_utf16(text: Expression) -> Column:
    """Decode a document from a JSON export, which stores each UTF-16 byte as one character."""
    text = as_column(text)
    return decode_utf16(
        F.encode(F.when(text.rlike(_WELL_FORMED_UTF16), text), "ISO-8859-1")
    )


def percent_encode(text: Expression) -> Column:
    """Percent-encode text for a URL path, leaving only letters, digits and `-._~` unescaped (RFC 3986)."""
    encoded = F.url_encode(as_column(text))
    for form_encoded, path_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded
