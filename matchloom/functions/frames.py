"""Wire format for topic messages: magic byte 0, a four-byte big-endian schema id, then the body."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.columns import Expression, as_column, first_failed_rule

HEADER_BYTES = 5
_MAGIC = b"\x00"


def frame(schema_id: int, body: Expression) -> Column:
    """Prepend the magic byte and schema id to a binary or UTF-8 text body."""
    return F.concat(
        F.lit(_MAGIC + schema_id.to_bytes(4, "big")), as_column(body).cast("binary")
    )


def has_header(message: Expression) -> Column:
    """Check whether a message starts with the magic byte and a complete schema id."""
    message = as_column(message)
    return (F.length(message) >= HEADER_BYTES) & (
        F.substring(message, 1, 1) == F.lit(_MAGIC)
    )


def frame_schema_id(message: Expression) -> Column:
    """Extract the unsigned schema id, or return null if the message is shorter than a header."""
    message = as_column(message)
    schema_id = F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).cast("bigint")
    return F.when(F.length(message) >= HEADER_BYTES, schema_id)


def frame_body(message: Expression) -> Column:
    """Return the message bytes after the header."""
    return F.substr(as_column(message), F.lit(HEADER_BYTES + 1))


def frame_error(message: Expression, known_ids: Iterable[int]) -> Column:
    """Validate a message header, returning `too_short`, `bad_magic`, `unknown_schema`, or null if it is valid."""
    message = as_column(message)
    return first_failed_rule(
        too_short=F.length(message) >= HEADER_BYTES,
        bad_magic=F.substring(message, 1, 1) == F.lit(_MAGIC),
        unknown_schema=frame_schema_id(message).isin(*known_ids),
    )
