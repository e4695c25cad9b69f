-- Per roster entry: match slots, picks and rank.
SELECT r.event_key, r.team_key,
       CAST((SELECT count(*) FROM match_alliance_teams s
             WHERE s.event_key = r.event_key AND s.team_key = r.team_key) AS BIGINT) AS n_slots,
       CAST((SELECT count(*) FROM alliance_teams p
             WHERE p.event_key = r.event_key AND p.team_key = r.team_key) AS BIGINT) AS n_picks,
       (SELECT min(k.rank) FROM rankings k
        WHERE k.event_key = r.event_key AND k.team_key = r.team_key) AS rank
FROM (SELECT DISTINCT event_key, team_key FROM event_teams) r
