-- FULL-scope events ordered by start date, ties by key.
WITH d AS (
    SELECT key, start_date,
           CAST(TIMESTAMPTZ '2026-03-14 18:00:00+00'
                AT TIME ZONE coalesce(nullif(timezone, ''), 'UTC') AS DATE)
             BETWEEN CAST(start_date - INTERVAL 1 DAY AS DATE)
                 AND CAST(end_date + INTERVAL 1 DAY AS DATE) AS active
    FROM season_events
)
SELECT key, start_date, CAST(row_number() OVER (ORDER BY start_date, key) AS INTEGER) AS position
FROM d WHERE NOT active
