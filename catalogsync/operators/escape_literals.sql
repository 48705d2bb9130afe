WITH c AS (SELECT def_pos, name, options, description,
                  row_number() OVER (PARTITION BY name ORDER BY def_pos DESC) AS rn
           FROM typedefs WHERE category = 'CLASSIFICATION'),
d AS (SELECT name, CASE WHEN options IS NOT NULL THEN map_extract_value(options, 'displayName')
                        ELSE description END AS display_name
      FROM c WHERE rn = 1)
SELECT name, display_name,
       replace(display_name, '''', '\''') AS compat,
       replace(replace(replace(replace(replace(display_name, '\', '\\'), '''', '\'''),
               chr(10), '\n'), chr(13), '\r'), '${', '$\{') AS safe
FROM d WHERE display_name IS NOT NULL
