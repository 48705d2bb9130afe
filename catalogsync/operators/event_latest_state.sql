WITH e AS (SELECT DISTINCT * FROM entity_events),
r AS (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY event_time DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY guid) AS n
      FROM e)
SELECT guid, entity_type, operation, event_time, operation = 'ENTITY_DELETE' AS deleted,
       CASE WHEN operation = 'ENTITY_DELETE' THEN NULL ELSE body END AS body, n AS n_events
FROM r WHERE rn = 1
