SELECT hit_pos, id, entityType,
       CASE entityType WHEN 'azure_synapse_dedicated_sql_db' THEN 'catalog'
                       WHEN 'azure_synapse_dedicated_sql_schema' THEN 'schema'
                       WHEN 'azure_synapse_dedicated_sql_table' THEN 'table' END AS level
FROM hits
