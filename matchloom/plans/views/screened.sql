-- Every envelope with the reason why it cannot be paired, if any.
SELECT *,
       CASE WHEN match_id IS NULL THEN 'no_match_id'
            WHEN data_type NOT IN ('POSTMATCH', 'BYTIME') THEN 'unknown_type'
            WHEN document IS NULL OR json_type(document) != 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_array_length(document, if(data_type = 'BYTIME', '$.frames', '$.participants')), 0) = 0
                THEN 'no_content'
       END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM match_envelopes)
