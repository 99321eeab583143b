-- uses: usable
SELECT user_id, count(*) AS envelopes, count(*) FILTER (copy_no > 1) AS repeats,
       count(*) FILTER (first_user != user_id) AS shared_repeats,
       count(*) FILTER (previous_payload != payload) AS changed_repeats,
       coalesce(sum(strlen(payload)) FILTER (copy_no > 1), 0)::BIGINT AS repeat_bytes
FROM (
    SELECT *, row_number() OVER copies AS copy_no, first_value(user_id) OVER copies AS first_user,
           lag(payload) OVER copies AS previous_payload
    FROM usable
    WINDOW copies AS (PARTITION BY match_id, data_type ORDER BY log_offset)
)
GROUP BY ALL
