SELECT DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000.0) AS INTEGER) AS event_date,
       count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM entity_events) GROUP BY 1
