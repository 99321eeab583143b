SELECT user_id, log_offset, riot_id, server, puuid, status, failure_reason
FROM download_statuses
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY user_id)
