-- Row counts of five stored tables; a full sync is needed when any is empty.
WITH c AS (
    SELECT 'teams' AS table_name, count(*) AS n FROM teams
    UNION ALL SELECT 'events', count(*) FROM season_events
    UNION ALL SELECT 'matches', count(*) FROM matches
    UNION ALL SELECT 'rankings', count(*) FROM rankings
    UNION ALL SELECT 'alliances', count(*) FROM alliances
)
SELECT table_name, CAST(n AS BIGINT) AS n, (SELECT bool_or(n = 0) FROM c) AS needs_full_sync
FROM c
