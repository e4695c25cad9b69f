-- Date of 2026-03-14 18:00 UTC in each stored event's zone (null or empty zone: UTC).
SELECT key, timezone,
       CAST(TIMESTAMPTZ '2026-03-14 18:00:00+00'
            AT TIME ZONE coalesce(nullif(timezone, ''), 'UTC') AS DATE) AS local_date
FROM season_events
