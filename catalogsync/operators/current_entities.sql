WITH ev AS (SELECT DISTINCT * FROM entity_events),
last AS (SELECT guid, operation, body
         FROM (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY event_time DESC, event_id DESC) AS rn FROM ev)
         WHERE rn = 1),
d AS (SELECT DISTINCT id, body FROM dumps),
m AS (SELECT coalesce(l.guid, d.id) AS guid,
             CASE WHEN l.guid IS NOT NULL THEN 'event' ELSE 'dump' END AS source,
             CASE WHEN l.guid IS NOT NULL THEN l.body ELSE d.body END AS body,
             coalesce(l.operation = 'ENTITY_DELETE', false) AS deleted
      FROM d FULL JOIN last l ON d.id = l.guid),
p AS (SELECT * FROM m
      WHERE NOT deleted
        AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.entities') = 'ARRAY'
                          AND json_array_length(body, '$.entities') >= 1
                          AND json_type(body, '$.entities[0]') = 'OBJECT' END, false))
SELECT guid, source, json_extract_string(body, '$.entities[0].typeName') AS type_name,
       json_extract_string(body, '$.entities[0].attributes.name') AS name,
       json_extract_string(body, '$.entities[0].attributes.qualifiedName') AS qualified_name,
       json_extract_string(body, '$.entities[0].attributes.userDescription') AS user_description
FROM p
WHERE json_extract_string(body, '$.entities[0].typeName') IN
      ('azure_synapse_dedicated_sql_db', 'azure_synapse_dedicated_sql_schema', 'azure_synapse_dedicated_sql_table')
