SELECT h.hit_pos, h.id, h.entityType, d.id IS NOT NULL AS found, d.body
FROM hits h LEFT JOIN (SELECT DISTINCT id, body FROM dumps) d ON h.id = d.id
WHERE h.entityType IN ('azure_synapse_dedicated_sql_db', 'azure_synapse_dedicated_sql_schema',
                       'azure_synapse_dedicated_sql_table')
