log AS MATERIALIZED (
    SELECT row_number() OVER () AS log_offset, NULL::TIMESTAMP AS logged_at, encode(line) AS payload
    FROM (
        SELECT unnest(regexp_split_to_array(file_text, '\r\n|\r|\n')) AS line
        FROM message_archives
        WHERE archive_id IN (SELECT max(archive_id) FROM message_archives GROUP BY file_name)
    )
)
