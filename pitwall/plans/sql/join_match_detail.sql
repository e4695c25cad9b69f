-- Event, match, side and slot; a side without slots appears once with a null team.
SELECT m.event_key, e.year, m.key AS match_key, m.comp_level, a.alliance_color, a.score,
       t.team_key, t.is_surrogate, t.is_dq
FROM matches m
JOIN season_events e ON e.key = m.event_key
JOIN match_alliances a ON a.match_key = m.key
LEFT JOIN match_alliance_teams t ON t.match_key = a.match_key AND t.alliance_color = a.alliance_color
