WITH d AS (SELECT DISTINCT id, body, fetched_at FROM dumps
           WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.id = dumps.id))
SELECT id,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.entities[0].typeName') END AS type_name,
       fetched_at
FROM d
