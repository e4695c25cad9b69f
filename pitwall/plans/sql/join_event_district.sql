-- Each stored event with its optional district's names.
SELECT e.key, e.district_key, d.abbreviation, d.display_name
FROM season_events e LEFT JOIN districts d ON d.key = e.district_key
