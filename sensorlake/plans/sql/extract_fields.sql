-- uses: message_log, parsed_log
SELECT log_offset, kinds.log_offset IS NOT NULL AS well_formed, kinds.* EXCLUDE (log_offset)
FROM log LEFT JOIN (
    SELECT log_offset,
        coalesce(max(kind) FILTER (name = 'device_id'), 'absent') AS device_id_kind,
        coalesce(max(kind) FILTER (name = 'timestamp'), 'absent') AS timestamp_kind,
        coalesce(max(kind) FILTER (name = 'temperature'), 'absent') AS temperature_kind,
        coalesce(max(kind) FILTER (name = 'humidity'), 'absent') AS humidity_kind,
        coalesce(max(kind) FILTER (name = 'record_id'), 'absent') AS record_id_kind
    FROM objects LEFT JOIN members USING (log_offset)
    GROUP BY log_offset
) AS kinds USING (log_offset)
