-- Order parsed from each stored alliance name of the form 'Alliance <digits>'.
SELECT event_key, name,
       CASE WHEN regexp_full_match(name, 'Alliance [0-9]+')
            THEN TRY_CAST(substr(name, 10) AS INTEGER) END AS parsed_order
FROM alliances
