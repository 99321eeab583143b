"""Column functions for match ids, user ids, player names, regions and queue names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.domain import SERVERS, SERVERS_BY_REGION
from matchloom.functions.columns import Expression, as_column

# Anchor with `\z` because `$` would also accept a trailing newline.
_MATCH_ID = rf"\A(?:{'|'.join(SERVERS)})_[0-9]{{10}}\z"
_UUID = r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def is_match_id(text: Expression) -> Column:
    """Check whether the text is a known server followed by `_` and ten digits. Null yields false."""
    return as_column(text).rlike(_MATCH_ID).eqNullSafe(True)


def is_uuid(text: Expression) -> Column:
    """Check whether the text is a UUID in standard hyphenated form. Null yields false."""
    return as_column(text).rlike(_UUID).eqNullSafe(True)


def server_of(match_id: Expression) -> Column:
    """Extract the server from a match id, or return null if the id is malformed."""
    return F.when(is_match_id(match_id), F.substring_index(as_column(match_id), "_", 1))


def region_of(server: Expression) -> Column:
    """Look up a server's routing region, or return null if the server is unknown."""
    entries = ", ".join(
        f"'{name}', '{region}'"
        for region, servers in SERVERS_BY_REGION.items()
        for name in servers
    )
    return F.try_element_at(F.expr(f"map({entries})"), as_column(server))


def queue_of(region: Expression, queue: str) -> Column:
    """Build the full queue name, `<region>-<queue>`."""
    return F.concat(as_column(region), F.lit(f"-{queue}"))


def split_player_tag(riot_id: Expression) -> Column:
    """Split `name#tag` into a struct of `game_name` and `tag_line`. Return null unless there is exactly one `#`."""
    parts = F.split(as_column(riot_id), "#")
    return F.when(
        F.size(parts) == 2,
        F.struct(parts[0].alias("game_name"), parts[1].alias("tag_line")),
    )
