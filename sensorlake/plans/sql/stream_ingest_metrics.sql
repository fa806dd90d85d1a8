-- uses: message_log, parsed_log
SELECT *, messages / sum(messages) OVER (PARTITION BY window_start) AS share
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, logged_at) AS window_start,
        coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM log JOIN judged USING (log_offset) GROUP BY ALL
)
