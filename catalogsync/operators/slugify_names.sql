WITH c AS (SELECT def_pos, name, options, description,
                  row_number() OVER (PARTITION BY name ORDER BY def_pos DESC) AS rn
           FROM typedefs WHERE category = 'CLASSIFICATION'),
d AS (SELECT name, CASE WHEN options IS NOT NULL THEN map_extract_value(options, 'displayName')
                        ELSE description END AS display_name
      FROM c WHERE rn = 1)
SELECT name, display_name,
       regexp_replace(regexp_replace(display_name,
           '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'),
           '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '_', 'g') AS slug
FROM d WHERE display_name IS NOT NULL
