WITH d AS (SELECT DISTINCT id, body FROM dumps),
p AS (SELECT id, body FROM d
      WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.entities') = 'ARRAY'
                          AND json_array_length(body, '$.entities') >= 1
                          AND json_type(body, '$.entities[0]') = 'OBJECT' END, false)
        AND json_extract_string(body, '$.entities[0].typeName') = 'azure_synapse_dedicated_sql_table'),
t AS (SELECT h.hit_pos, p.body, json_extract_string(p.body, '$.entities[0].attributes.name') AS table_name,
             coalesce(json_extract_string(p.body, '$.entities[0].relationshipAttributes.columns[*].guid'), []) AS refs
      FROM hits h JOIN p ON h.id = p.id WHERE h.entityType = 'azure_synapse_dedicated_sql_table'),
r AS (SELECT hit_pos, table_name, CAST(i AS INTEGER) AS column_pos, refs[i + 1] AS g,
             json_extract(body, '$.referredEntities."' || refs[i + 1] || '"') AS e
      FROM (SELECT hit_pos, body, table_name, refs, unnest(range(len(refs))) AS i FROM t)),
c AS (SELECT hit_pos, table_name, column_pos, json_extract_string(e, '$.attributes.name') AS column_name,
             json_extract_string(e, '$.attributes.data_type') AS data_type
      FROM r
      WHERE json_extract_string(e, '$.typeName') = 'azure_synapse_dedicated_sql_column'
        AND json_extract_string(e, '$.guid') = g)
SELECT hit_pos, table_name, CAST(count(*) AS INTEGER) AS n_columns,
       'CREATE TABLE IF NOT EXISTS ' || table_name || ' ('
       || string_agg(column_name || ' ' || CASE WHEN data_type = 'varchar' THEN 'string' ELSE data_type END, ', '
                     ORDER BY column_pos)
       || ');' AS statement
FROM c GROUP BY hit_pos, table_name
