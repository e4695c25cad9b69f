-- Each parent event with each of its divisions.
SELECT p.key AS parent_key, p.name AS parent_name, c.key AS division_key, c.name AS division_name
FROM season_events c JOIN season_events p ON p.key = c.parent_event_key
