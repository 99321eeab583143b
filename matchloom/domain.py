"""Domain constants for the game and the download service."""

# Game servers grouped by routing region.
SERVERS_BY_REGION = {
    "europe": ("EUW1", "EUN1", "RU", "TR1"),
    "americas": ("NA1", "BR1", "LA1", "LA2"),
    "asia": ("KR", "JP1"),
    "sea": ("OC1", "PH2", "SG2", "TH2", "TW2", "VN2"),
}
SERVERS = tuple(server for servers in SERVERS_BY_REGION.values() for server in servers)

# Work queues are named `<region>-<queue>`. The esports region has no servers and only receives manually created tasks.
QUEUE_REGIONS = (*SERVERS_BY_REGION, "esports")
ACCOUNT_QUEUE = "riotId"
LISTING_QUEUE = "matchIds"
MATCH_QUEUE = "match"
QUEUES = (ACCOUNT_QUEUE, LISTING_QUEUE, MATCH_QUEUE)

# The two document types (halves) that make up a match.
RESULT = "POSTMATCH"
TIMELINE = "BYTIME"
DATA_TYPES = (RESULT, TIMELINE)

# Only matches with this queue ID and type are downloaded.
RANKED_QUEUE_ID = 420
RANKED_MATCH_TYPE = "ranked"

# Default ranked seasons as (season, first day, last day), used when the caller provides no season calendar.
RANKED_SEASONS = (
    ("2024-S2", "2024-05-15", "2024-09-24"),
    ("2024-S3", "2024-09-25", "2025-01-06"),
    ("2025-S1", "2025-01-09", "2025-04-29"),
)

# Team 100 occupies slots 1-5 and team 200 slots 6-10. Each team has one player per position.
POSITIONS = ("TOP", "JUNGLE", "MID", "BOT", "UTILITY")

# Timeline event types included in statistics.
ELITE_EVENTS = ("DRAGON", "VOID")
OBJECTIVE_EVENTS = ("BUILDING", *ELITE_EVENTS)

# Statuses and failure reasons for user downloads.
DOWNLOAD_STATUSES = ("PROCESSING", "COMPLETED", "FAILED")
FAILURE_REASONS = (
    "NOT_FOUND",
    "RETRIES_EXCEEDED",
    "NETWORK_ERROR",
    "TIMEOUT",
    "UNKNOWN_ERROR",
)
