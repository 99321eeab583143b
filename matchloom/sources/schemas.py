"""Input table schemas. Timestamps are UTC; `log_offset` is a record's unique position in its log."""

TABLE_SCHEMAS = {
    # Fetched documents: a result and a timeline per match, in any order.
    "match_envelopes": """
        log_offset bigint, match_id string, obtained_at int, user_id string, puuid string, data_type string,
        payload string""",
    # One performance metric per player and game.
    "player_events": """
        log_offset bigint, event_time timestamp_ntz, player string, team_position string, champion string,
        metric double""",
    # User requests to download an account's matches.
    "download_requests": """
        log_offset bigint, requested_at timestamp_ntz, user_id string, riot_id string, server string, puuid string""",
    # The download status log, keyed by user.
    "download_statuses": """
        log_offset bigint, logged_at timestamp_ntz, user_id string, riot_id string, server string, puuid string,
        status string, epoch_time bigint, failure_reason string""",
    # Catalog tables: game accounts, known matches, and the player-to-match mapping.
    "players": "puuid string, user_id string, riot_id string, registered boolean, server string",
    "match_status": "match_id string, status string",
    "player_match": "match_id string, puuid string",
    # Catalog calls that have not been applied yet.
    "catalog_calls": "call_id bigint, called_at timestamp_ntz, call_type string, match_id string, status string",
    # Per-account match listings from the game service.
    "match_listings": "puuid string, match_id string, game_start bigint, queue_id int, match_type string",
    # Tasks pushed to the regional work queues; `taken_at` is null while a task is pending.
    "queue_tasks": """
        task_id bigint, pushed_at timestamp_ntz, taken_at timestamp_ntz, region string, queue_name string,
        origin string, user_id string, puuid string, riot_id string, start_ts bigint, end_ts bigint, match_id string,
        data_type string""",
    # The fetcher's log, one row per attempt.
    "fetch_attempts": """
        task_id bigint, attempt_no int, sent_at timestamp_ntz, region string, route string, http_status int,
        retry_after string, limit_type string, duration_ms int, body string""",
    # Raw topic messages and file lines.
    "raw_records": "record_id bigint, source_kind string, source_name string, record_key binary, record_bytes binary",
    # The schema registry. A topic's current schema is the one with the highest ID.
    "wire_schemas": "schema_id bigint, topic string, schema_json string",
    # Raw messages from partitioned topics; offsets are only comparable within a partition.
    "wire_messages": """
        message_id bigint, topic string, partition_no int, partition_offset bigint, appended_at timestamp_ntz,
        record_key binary, record_bytes binary""",
}
