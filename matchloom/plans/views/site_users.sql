-- The accounts of registered users.
SELECT puuid, user_id, server FROM players WHERE registered AND user_id IS NOT NULL
