WITH d AS (SELECT DISTINCT id, body FROM dumps),
p AS (SELECT id, body FROM d
      WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.entities') = 'ARRAY'
                          AND json_array_length(body, '$.entities') >= 1
                          AND json_type(body, '$.entities[0]') = 'OBJECT' END, false))
SELECT h.hit_pos, h.id AS guid,
       json_extract_string(p.body, '$.entities[0].attributes.name') AS catalog_name,
       regexp_replace(coalesce(json_extract_string(p.body, '$.entities[0].attributes.userDescription'), ''),
                      '<[^>]+>', '', 'g') AS description,
       coalesce(json_extract_string(p.body, '$.entities[0].labels[*]'), []) AS labels,
       coalesce(json_extract_string(p.body, '$.entities[0].classifications[*].typeName'), []) AS classifications
FROM hits h JOIN p ON h.id = p.id
WHERE h.entityType = 'azure_synapse_dedicated_sql_db'
