SELECT hit_pos, id, qualifiedName, entityType FROM hits
WHERE qualifiedName = 'mssql://dwpool-hub.corp.invalid/enterprise_dw'
   OR starts_with(qualifiedName, 'mssql://dwpool-hub.corp.invalid/enterprise_dw/')
