-- Distinct districts of surviving events over all four columns.
WITH ok AS (
    SELECT DISTINCT endpoint, fetched_at, body
    FROM responses
    WHERE status = 200 AND regexp_full_match(endpoint, '/events/[^/]+')
), parsed AS (
    SELECT endpoint, fetched_at,
           json_transform(body, '[{"key":"VARCHAR","name":"VARCHAR","event_code":"VARCHAR",
             "event_type":"INTEGER",
             "district":{"key":"VARCHAR","abbreviation":"VARCHAR","display_name":"VARCHAR",
                         "year":"INTEGER"},
             "start_date":"VARCHAR","end_date":"VARCHAR","year":"INTEGER","timezone":"VARCHAR",
             "lat":"DOUBLE","lng":"DOUBLE","division_keys":["VARCHAR"],
             "parent_event_key":"VARCHAR"}]') AS doc
    FROM ok WHERE json_valid(body) AND json_type(body) IN ('ARRAY', 'NULL')
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                   lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
), elements AS (
    SELECT endpoint, fetched_at, unnest(range(len(doc))) AS pos, unnest(doc) AS e
    FROM parsed WHERE doc IS NOT NULL
), surviving AS (
    SELECT * FROM elements
    WHERE e.event_type IS NOT NULL AND e.event_type NOT IN (-1, 7, 99, 100)
      AND e.key IS NOT NULL AND e.key NOT IN ('2020cmptx', '2020cmpmi', '2020award')
      AND e.name IS NOT NULL AND NOT contains(e.name, 'Cancelled')
)
SELECT DISTINCT e.district.key AS key, e.district.year AS year,
       e.district.abbreviation AS abbreviation, e.district.display_name AS display_name
FROM surviving WHERE e.district IS NOT NULL
