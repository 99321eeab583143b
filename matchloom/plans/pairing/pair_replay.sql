-- uses: emitted
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY pair_offset) AS pair_no,
       result_offset, timeline_offset
FROM emitted
