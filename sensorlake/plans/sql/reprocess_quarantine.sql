-- uses: message_log, parsed_log
WITH respelled AS (
    SELECT log_offset, text, text[:10] || 'T' || text[12:] AS with_t,
        CASE WHEN kind = 'number' AND regexp_full_match(text, '\d{10}') THEN 'epoch_seconds'
            WHEN kind = 'number' AND regexp_full_match(text, '\d{13}') THEN 'epoch_millis'
            WHEN text[11] = ' ' AND regexp_full_match(with_t,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{0,9})?)?'
                || '(([Zz]|[+-]((0\d|1[0-7]):[0-5]\d(:[0-5]\d)?|18:00(:00)?))(\[[^\]\s]+\])?)?')
            THEN 'space' END AS repair,
        CASE repair WHEN 'epoch_seconds' THEN make_timestamp(text::BIGINT * 1000000)
            WHEN 'epoch_millis' THEN make_timestamp(text::BIGINT * 1000)
            WHEN 'space' THEN try_cast(regexp_extract(with_t, '^.{11}[\d:.]+') AS TIMESTAMP)
        END AS repaired_ts
    FROM members WHERE name = 'timestamp'
)
SELECT log_offset, repair, device_id, repaired_ts AS event_ts, temperature, humidity, record_id
FROM judged JOIN respelled USING (log_offset)
WHERE reject_reason = 'bad_timestamp' AND repaired_ts IS NOT NULL
    AND temperature IS NOT NULL AND humidity IS NOT NULL AND record_id IS NOT NULL
