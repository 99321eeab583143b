-- The listings of ranked matches.
SELECT puuid, match_id, game_start FROM match_listings WHERE queue_id = 420 AND match_type = 'ranked'
