SELECT hit_pos, id, qualifiedName, entityType FROM hits
