SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS messages,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM sensor_messages GROUP BY ALL
