-- Team number of each distinct roster key of the form frc<digits>, else null.
SELECT DISTINCT team_key,
       CASE WHEN regexp_full_match(team_key, 'frc[0-9]+')
            THEN TRY_CAST(substr(team_key, 4) AS INTEGER) END AS team_number
FROM event_teams
