-- Wins, losses, ties per team and season from matches where both sides were played.
WITH per AS (
    SELECT match_key,
           max(score) FILTER (WHERE alliance_color = 'red') AS red,
           max(score) FILTER (WHERE alliance_color = 'blue') AS blue
    FROM match_alliances GROUP BY match_key
), played AS (
    SELECT * FROM per WHERE red IS NOT NULL AND blue IS NOT NULL AND red <> -1 AND blue <> -1
), slots AS (
    SELECT t.team_key, t.match_key,
           CASE WHEN t.alliance_color = 'red' THEN p.red ELSE p.blue END AS own,
           CASE WHEN t.alliance_color = 'red' THEN p.blue ELSE p.red END AS other
    FROM match_alliance_teams t JOIN played p USING (match_key)
    WHERE NOT t.is_surrogate AND t.alliance_color IN ('red', 'blue')
)
SELECT team_key, CAST(substr(match_key, 1, 4) AS INTEGER) AS year,
       CAST(sum(CASE WHEN own > other THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN own < other THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       CAST(sum(CASE WHEN own = other THEN 1 ELSE 0 END) AS BIGINT) AS ties,
       CAST(count(*) AS BIGINT) AS played
FROM slots GROUP BY ALL
