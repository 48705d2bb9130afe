WITH c AS (SELECT def_pos, name, options, description,
                  row_number() OVER (PARTITION BY name ORDER BY def_pos DESC) AS rn
           FROM typedefs WHERE category = 'CLASSIFICATION')
SELECT name, def_pos,
       CASE WHEN options IS NOT NULL THEN map_extract_value(options, 'displayName')
            ELSE description END AS display_name
FROM c WHERE rn = 1
