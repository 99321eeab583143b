-- uses: participants
SELECT *, count(*) OVER (PARTITION BY season, team_position, axis) AS peers,
       (rank() OVER (PARTITION BY season, team_position, axis ORDER BY axis_value) - 1
        + count(*) OVER (PARTITION BY season, team_position, axis, axis_value) / 2) / peers AS percentile
FROM (
    SELECT puuid, season, position AS team_position,
           (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda,
           sum(visionScore) / count(visionScore) AS visionScore,
           sum(minionsKilled) / count(minionsKilled) AS minionsKilled
    FROM participants
    WHERE has_position
    GROUP BY ALL
) UNPIVOT (axis_value FOR axis IN (kda, visionScore, minionsKilled))
