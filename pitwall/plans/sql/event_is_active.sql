-- Events active at 2026-03-14 18:00 UTC: local date within the dates widened by one day.
WITH d AS (
    SELECT key, start_date, end_date,
           CAST(TIMESTAMPTZ '2026-03-14 18:00:00+00'
                AT TIME ZONE coalesce(nullif(timezone, ''), 'UTC') AS DATE) AS local_date
    FROM season_events
)
SELECT key, local_date,
       local_date BETWEEN CAST(start_date - INTERVAL 1 DAY AS DATE)
                      AND CAST(end_date + INTERVAL 1 DAY AS DATE) AS active
FROM d
