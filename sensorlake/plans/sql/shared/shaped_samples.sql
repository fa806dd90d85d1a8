-- printf rounds the exact binary value, ties to even. Adding zero drops the sign of -0.0.
shaped AS (
    SELECT 'sensor_' || sensor_no AS device_id, sampled_at AS event_ts,
        printf('%.2f', temperature)::DOUBLE + 0.0 AS temperature,
        printf('%.2f', humidity)::DOUBLE + 0.0 AS humidity,
        row_number() OVER (PARTITION BY run_id ORDER BY sampled_at, sample_id) - 1 AS record_id
    FROM sensor_samples
    WHERE isfinite(temperature) AND isfinite(humidity)
)
