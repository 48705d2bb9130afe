WITH parsed AS (
  SELECT guid, event_time, event_id, operation = 'ENTITY_DELETE' AS deleted,
         CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM entity_events
), versions AS (
  SELECT guid, event_time, arg_max(CASE WHEN deleted THEN [] ELSE coalesce(list_distinct(
           json_extract_string(doc, '$.entities[0].classifications[*].typeName')), []) END, event_id) AS names
  FROM parsed
  WHERE deleted OR json_array_length(doc, '$.entities') > 0
  GROUP BY guid, event_time
), numbered AS (
  SELECT guid, event_time, names, row_number() OVER w AS i, lead(event_time) OVER w AS next_time
  FROM versions WINDOW w AS (PARTITION BY guid ORDER BY event_time)
), carried AS (
  SELECT guid, event_time, i, next_time, unnest(names) AS type_name FROM numbered
), islands AS (
  SELECT *, i - row_number() OVER (PARTITION BY guid, type_name ORDER BY i) AS island FROM carried
)
SELECT guid, type_name, min(event_time) AS valid_from,
       nullif(max(coalesce(next_time, 'infinity'::TIMESTAMPTZ)), 'infinity'::TIMESTAMPTZ) AS valid_to, count(*) AS n_versions
FROM islands GROUP BY guid, type_name, island
