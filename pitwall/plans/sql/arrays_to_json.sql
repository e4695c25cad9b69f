-- Ranking value lists as JSON text.
SELECT event_key, team_key,
       CAST(to_json(sort_orders) AS VARCHAR) AS sort_orders_json,
       CAST(to_json(extra_stats) AS VARCHAR) AS extra_stats_json
FROM rankings
