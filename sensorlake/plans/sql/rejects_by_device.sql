-- uses: message_log, parsed_log
SELECT sender AS device_id, CAST(sum(copies) AS BIGINT) AS messages,
    CAST(sum(copies) FILTER (reject_reason IS NOT NULL) AS BIGINT) AS rejected,
    first(reject_reason ORDER BY copies DESC, reject_reason)
        FILTER (reject_reason IS NOT NULL) AS usual_reason
FROM (
    SELECT CASE WHEN reject_reason = 'malformed_json'
            THEN nullif(
                regexp_extract(payload_text, '["'']device_id["'']: ?["'']([\w-]+)["'']', 1), '')
            ELSE device_id END AS sender,
        reject_reason, count(*) AS copies
    FROM judged JOIN decoded USING (log_offset) GROUP BY ALL
)
GROUP BY sender HAVING rejected > 0
