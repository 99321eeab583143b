-- uses: paired
SELECT match_id, result_offset, timeline_offset,
       (SELECT count(*) FROM results WHERE results.match_id = paired.match_id) AS result_copies,
       (SELECT count(*) FROM timelines WHERE timelines.match_id = paired.match_id) AS timeline_copies,
       gameStart AS game_start, coalesce(len(events), 0)::INT AS event_count
FROM paired
