SELECT hit_pos, id, qualifiedName, entityType FROM hits h
WHERE entityType IN ('azure_synapse_dedicated_sql_db', 'azure_synapse_dedicated_sql_schema',
                     'azure_synapse_dedicated_sql_table')
  AND NOT EXISTS (SELECT 1 FROM dumps d WHERE d.id = h.id)
