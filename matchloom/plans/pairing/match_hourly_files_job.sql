-- uses: emitted, results, timelines
SELECT strftime(epoch_ms(1000::BIGINT * if(pair_offset = result_offset, result_at, timeline_at)), '%Y-%m-%d--%H')
           AS folder,
       match_id, count(*) AS line_count,
       sum(list_sum([p.kills FOR p IN participants]))::BIGINT AS kills,
       coalesce(sum(len([e FOR e IN events IF e.kind IN ('BUILDING', 'DRAGON', 'VOID')])), 0)::BIGINT
           AS objective_events
FROM emitted JOIN results USING (match_id, result_offset) JOIN timelines USING (match_id, timeline_offset)
GROUP BY folder, match_id
