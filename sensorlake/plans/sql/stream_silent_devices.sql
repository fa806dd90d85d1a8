-- uses: message_log, parsed_log
SELECT device_id, logged_at AS last_seen,
    lead(logged_at) OVER (PARTITION BY device_id ORDER BY logged_at) AS back_at
FROM (SELECT DISTINCT device_id, logged_at FROM accepted)
QUALIFY coalesce(back_at, (SELECT max(logged_at) FROM log)) > last_seen + INTERVAL 2 HOURS
