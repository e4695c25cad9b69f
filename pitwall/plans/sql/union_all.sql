-- Red side rows stacked on blue side rows, each with its match's event.
SELECT a.match_key, a.alliance_color, m.event_key, a.score
FROM match_alliances a JOIN matches m ON m.key = a.match_key WHERE a.alliance_color = 'red'
UNION ALL
SELECT a.match_key, a.alliance_color, m.event_key, a.score
FROM match_alliances a JOIN matches m ON m.key = a.match_key WHERE a.alliance_color = 'blue'
