-- Invalid payloads are cut, in hexadecimal, into whole characters and broken-off ones.
decoded AS (
    SELECT *, CASE WHEN payload IS NOT NULL THEN try(decode(payload)) IS NOT NULL END AS was_valid,
        CASE WHEN was_valid THEN try(decode(payload)) ELSE array_to_string(list_transform(
            regexp_extract_all(hex(payload),
                '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
                || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..'),
            lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')
        END AS payload_text
    FROM log
),
-- The leading object, with up to five levels of braces. DuckDB's own check would let trailing
-- commas, NaN and Infinity pass, so those are looked for once the strings are blanked out.
objects AS (
    SELECT log_offset, logged_at, object
    FROM (
        SELECT *, regexp_extract(payload_text, '(?s)^[ \t\r\n]*'
                || repeat('\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|', 5) || repeat(')*\}', 5)) AS object
        FROM decoded
    )
    WHERE json_valid(object) AND NOT regexp_matches(
        regexp_replace(object, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
),
members AS (
    SELECT log_offset, logged_at, member.key AS name,
        CASE member.type WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
            ELSE lower(member.type) END AS kind,
        CASE WHEN kind IN ('object', 'array') THEN ''
            ELSE coalesce(member.value ->> '$', 'null') END AS text
    FROM objects, json_each(object) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY log_offset, member.key)
),
typed AS (
    SELECT *, regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
        CASE WHEN regexp_full_match(
                trimmed, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity)')
            THEN try_cast(rtrim(trimmed, 'dDfF') AS DOUBLE) END AS measured,
        coalesce(measured, (kind = 'boolean' AND text = 'true')::DOUBLE) AS as_double,
        coalesce(
            CASE WHEN regexp_full_match(trimmed, '[+-]?\d+') THEN try_cast(trimmed AS BIGINT) END,
            try_cast(trunc(as_double) AS BIGINT), 0) AS as_long,
        CASE WHEN regexp_full_match(text,
                '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{0,9})?)?'
                || '(([Zz]|[+-]((0\d|1[0-7]):[0-5]\d(:[0-5]\d)?|18:00(:00)?))(\[[^\]\s]+\])?)?')
            THEN try_cast(regexp_extract(upper(text), '^.{11}[\d:.]+') AS TIMESTAMP)
        END AS as_timestamp
    FROM members
),
judged AS (
    SELECT log_offset,
        max(text) FILTER (name = 'device_id') AS device_id,
        max(as_timestamp) FILTER (name = 'timestamp') AS event_ts,
        max(as_double) FILTER (name = 'temperature') AS temperature,
        max(as_double) FILTER (name = 'humidity') AS humidity,
        max(as_long) FILTER (name = 'record_id') AS record_id,
        max(measured) FILTER (name = 'temperature') AS measured_temperature,
        max(measured) FILTER (name = 'battery' AND kind = 'number') AS battery,
        CASE WHEN count(object) = 0 THEN 'malformed_json'
            WHEN device_id IS NULL THEN 'missing_device_id'
            WHEN count(*) FILTER (name = 'timestamp') = 0 THEN 'missing_timestamp'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN temperature IS NULL THEN 'missing_temperature'
            WHEN humidity IS NULL THEN 'missing_humidity'
            WHEN record_id IS NULL THEN 'missing_record_id' END AS reject_reason
    FROM log LEFT JOIN objects USING (log_offset) LEFT JOIN typed USING (log_offset)
    GROUP BY log_offset
),
accepted AS (
    SELECT judged.*, logged_at FROM judged JOIN log USING (log_offset) WHERE reject_reason IS NULL
)
