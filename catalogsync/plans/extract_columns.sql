WITH d AS (SELECT DISTINCT id, body FROM dumps),
p AS (SELECT id, body FROM d
      WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.entities') = 'ARRAY'
                          AND json_array_length(body, '$.entities') >= 1
                          AND json_type(body, '$.entities[0]') = 'OBJECT' END, false)
        AND json_extract_string(body, '$.entities[0].typeName') = 'azure_synapse_dedicated_sql_table'),
t AS (SELECT h.hit_pos, p.body,
             coalesce(json_extract_string(p.body, '$.entities[0].relationshipAttributes.columns[*].guid'), []) AS refs
      FROM hits h JOIN p ON h.id = p.id WHERE h.entityType = 'azure_synapse_dedicated_sql_table'),
r AS (SELECT hit_pos, CAST(i AS INTEGER) AS column_pos, refs[i + 1] AS g,
             json_extract(body, '$.referredEntities."' || refs[i + 1] || '"') AS ent
      FROM (SELECT hit_pos, body, refs, unnest(range(len(refs))) AS i FROM t))
SELECT hit_pos, column_pos, g AS guid,
       json_extract_string(ent, '$.attributes.name') AS column_name,
       json_extract_string(ent, '$.attributes.data_type') AS data_type,
       CAST(json_extract(ent, '$.attributes.length') AS BIGINT) AS length,
       regexp_replace(coalesce(json_extract_string(ent, '$.attributes.userDescription'), ''), '<[^>]+>', '', 'g')
           AS description,
       coalesce(json_extract_string(ent, '$.classifications[*].typeName'), []) AS classifications
FROM r
WHERE json_extract_string(ent, '$.typeName') = 'azure_synapse_dedicated_sql_column'
  AND json_extract_string(ent, '$.guid') = g
