SELECT r.log_offset, r.user_id, s.log_offset AS status_offset, s.status AS last_status,
       coalesce(s.status = 'PROCESSING', false) AS blocked
FROM download_requests r LEFT JOIN download_statuses s ON s.user_id = r.user_id AND s.logged_at < r.requested_at
QUALIFY row_number() OVER (PARTITION BY r.log_offset ORDER BY s.logged_at DESC, s.log_offset DESC) = 1
