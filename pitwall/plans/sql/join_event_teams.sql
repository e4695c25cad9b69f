-- Roster pairs whose event and team exist, with their attributes.
SELECT r.event_key, e.name AS event_name, e.year, r.team_key, t.team_number, t.nickname
FROM (SELECT DISTINCT event_key, team_key FROM event_teams) r
JOIN season_events e ON e.key = r.event_key
JOIN teams t ON t.key = r.team_key
