SELECT level, catalog_name, schema_name, table_name, column_name, comment, set_at,
       regexp_replace(coalesce(comment, ''), '<[^>]+>', '', 'g') AS clean
FROM target_comments
