-- Alliances with event name, captain, pick count and backup nicknames.
SELECT a.event_key, a.name, e.name AS event_name,
       (SELECT max(p.team_key) FROM alliance_teams p
        WHERE p.event_key = a.event_key AND p.alliance_name = a.name AND p.pick_order = 1) AS captain,
       CAST((SELECT count(*) FROM alliance_teams p
             WHERE p.event_key = a.event_key AND p.alliance_name = a.name) AS BIGINT) AS n_picks,
       ti.nickname AS backup_in_nickname, tout.nickname AS backup_out_nickname
FROM alliances a
LEFT JOIN season_events e ON e.key = a.event_key
LEFT JOIN teams ti ON ti.key = a.backup_in
LEFT JOIN teams tout ON tout.key = a.backup_out
