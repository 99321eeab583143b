-- uses: emitted
SELECT match_id, result_offset, timeline_offset,
       (1 + 3 * (pair_offset::HUGEINT - (SELECT min(log_offset) FROM match_envelopes))
            // (SELECT max(log_offset)::HUGEINT - min(log_offset) + 1 FROM match_envelopes))::INT AS run_no
FROM emitted
