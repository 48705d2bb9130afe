WITH r AS (SELECT *, row_number() OVER (
               PARTITION BY level, catalog_name, schema_name, table_name, column_name
               ORDER BY set_at DESC, comment DESC NULLS LAST) AS rn
           FROM target_comments),
n AS (SELECT level, catalog_name, schema_name, table_name, column_name, count(*) AS n_writes
      FROM (SELECT DISTINCT * FROM target_comments) GROUP BY ALL)
SELECT r.level, r.catalog_name, r.schema_name, r.table_name, r.column_name, r.comment, r.set_at,
       n.n_writes
FROM r JOIN n ON r.level IS NOT DISTINCT FROM n.level AND r.catalog_name IS NOT DISTINCT FROM n.catalog_name
             AND r.schema_name IS NOT DISTINCT FROM n.schema_name AND r.table_name IS NOT DISTINCT FROM n.table_name
             AND r.column_name IS NOT DISTINCT FROM n.column_name
WHERE r.rn = 1
