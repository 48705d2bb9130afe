WITH s AS (
WITH d AS (SELECT DISTINCT id, body FROM dumps),
p AS (SELECT id, body, json_extract_string(body, '$.entities[0].typeName') AS type_name FROM d
      WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.entities') = 'ARRAY'
                          AND json_array_length(body, '$.entities') >= 1
                          AND json_type(body, '$.entities[0]') = 'OBJECT' END, false)),
ent AS (SELECT h.hit_pos, h.entityType, p.body,
               json_extract(p.body, '$.entities[0].classifications') AS cls
        FROM hits h JOIN p ON h.id = p.id
        WHERE h.entityType IN ('azure_synapse_dedicated_sql_db', 'azure_synapse_dedicated_sql_schema')
           OR (h.entityType = 'azure_synapse_dedicated_sql_table' AND p.type_name = 'azure_synapse_dedicated_sql_table')),
ent_items AS (SELECT hit_pos, -1 AS column_pos, CAST(i AS INTEGER) AS item_pos,
                     json_extract_string(cls, '$[' || i || '].typeName') AS type_name,
                     json_extract_string(cls, '$[' || i || '].attributes.endorsement') AS endorsement_value
              FROM (SELECT hit_pos, cls, unnest(range(CAST(coalesce(json_array_length(cls), 0) AS BIGINT))) AS i FROM ent)),
t AS (SELECT hit_pos, body,
             coalesce(json_extract_string(body, '$.entities[0].relationshipAttributes.columns[*].guid'), []) AS refs
      FROM ent WHERE entityType = 'azure_synapse_dedicated_sql_table'),
r AS (SELECT hit_pos, CAST(i AS INTEGER) AS column_pos, refs[i + 1] AS g,
             json_extract(body, '$.referredEntities."' || refs[i + 1] || '"') AS e
      FROM (SELECT hit_pos, body, refs, unnest(range(len(refs))) AS i FROM t)),
c AS (SELECT hit_pos, column_pos, json_extract(e, '$.classifications') AS cls FROM r
      WHERE json_extract_string(e, '$.typeName') = 'azure_synapse_dedicated_sql_column'
        AND json_extract_string(e, '$.guid') = g),
col_items AS (SELECT hit_pos, column_pos, CAST(i AS INTEGER) AS item_pos,
                     json_extract_string(cls, '$[' || i || '].typeName') AS type_name,
                     'Certified' AS endorsement_value
              FROM (SELECT hit_pos, column_pos, cls, unnest(range(CAST(coalesce(json_array_length(cls), 0) AS BIGINT))) AS i FROM c)),
items AS (SELECT * FROM ent_items UNION ALL SELECT * FROM col_items)
SELECT hit_pos, CAST(column_pos AS INTEGER) AS column_pos, item_pos, type_name,
       coalesce(type_name = 'MICROSOFT.POWERBI.ENDORSEMENT', false) AS is_endorsement,
       CASE WHEN coalesce(type_name = 'MICROSOFT.POWERBI.ENDORSEMENT', false) THEN endorsement_value END AS endorsement
FROM items
),
dict AS (SELECT name, CASE WHEN options IS NOT NULL THEN map_extract_value(options, 'displayName')
                          ELSE description END AS display_name
         FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY def_pos DESC) AS rn
               FROM typedefs WHERE category = 'CLASSIFICATION') WHERE rn = 1)
SELECT s.hit_pos, s.column_pos, s.item_pos, s.type_name,
       CASE WHEN d.name IS NOT NULL AND d.display_name IS NOT NULL THEN d.display_name END AS display_name,
       CASE WHEN d.name IS NULL THEN 'unknown' WHEN d.display_name IS NULL THEN 'missing_display' ELSE 'ok' END
           AS status
FROM s LEFT JOIN dict d ON s.type_name = d.name
WHERE NOT s.is_endorsement
