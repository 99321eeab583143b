-- uses: paired
WITH RECURSIVE games AS (
    SELECT unnest([team100Id, team200Id]) AS club_id, unnest([team200Id, team100Id]) AS opponent_id,
           unnest([100, 200]) = winningTeam AS won
    FROM paired
    WHERE decided AND team100Id != team200Id
), steps AS (
    SELECT 0 AS step, club_id, count(*) AS matches, count(*) FILTER (won) AS wins, 1::DOUBLE AS strength
    FROM games
    GROUP BY club_id
    UNION ALL
    SELECT own.step + 1, own.club_id, own.matches, own.wins,
           (own.wins + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM steps own JOIN games USING (club_id) JOIN steps other ON other.club_id = opponent_id
    WHERE own.step < 20
    GROUP BY own.step, own.club_id, own.matches, own.wins, own.strength
)
SELECT club_id, matches, wins, strength FROM steps WHERE step = 20
