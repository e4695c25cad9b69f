-- FULL (inactive), LIVE (active, 2026) and YEAR (inactive, 2026) scope memberships.
WITH d AS (
    SELECT key, year,
           CAST(TIMESTAMPTZ '2026-03-14 18:00:00+00'
                AT TIME ZONE coalesce(nullif(timezone, ''), 'UTC') AS DATE)
             BETWEEN CAST(start_date - INTERVAL 1 DAY AS DATE)
                 AND CAST(end_date + INTERVAL 1 DAY AS DATE) AS active
    FROM season_events
)
SELECT key, 'FULL' AS scope FROM d WHERE NOT active
UNION ALL SELECT key, 'LIVE' FROM d WHERE active AND year = 2026
UNION ALL SELECT key, 'YEAR' FROM d WHERE NOT active AND year = 2026
