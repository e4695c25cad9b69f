-- Sorted set of roster teams per event.
SELECT event_key, list_sort(list_distinct(list(team_key))) AS team_keys
FROM event_teams GROUP BY event_key
