SELECT hit_pos, id, qualifiedName, entityType FROM hits
WHERE entityType IN ('azure_synapse_dedicated_sql_db', 'azure_synapse_dedicated_sql_schema',
                     'azure_synapse_dedicated_sql_table', 'azure_synapse_dedicated_sql_view')
