WITH p AS (SELECT hit_pos, qualifiedName, string_split(qualifiedName, '/') AS parts FROM hits)
SELECT hit_pos, qualifiedName, CAST(len(parts) AS INTEGER) AS n_segments,
       CASE WHEN len(parts) >= 3 THEN parts[-3] END AS catalog_name,
       CASE WHEN len(parts) >= 3 THEN parts[-2] END AS schema_name,
       coalesce(len(parts) >= 3, false) AS valid
FROM p
