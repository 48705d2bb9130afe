SELECT to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS window_start, entity_type,
       operation, count(*) AS n_events
FROM (SELECT DISTINCT * FROM entity_events) GROUP BY ALL
