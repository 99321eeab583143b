SELECT topic, partition_no, partition_offset, message_id,
       CASE WHEN appended_at < '2024-10-01' THEN 1 WHEN appended_at < '2025-01-01' THEN 2 ELSE 3 END AS run_no,
       hex(record_key) AS key_hex, sha256(record_bytes) AS value_sha256
FROM wire_messages
QUALIFY topic != 'download-status' OR record_key IS NULL
     OR (partition_offset = max(partition_offset) OVER (PARTITION BY topic, partition_no, record_key)
         AND record_bytes IS NOT NULL)
