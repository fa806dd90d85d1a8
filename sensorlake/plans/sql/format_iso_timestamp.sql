SELECT sample_id,
    replace(strftime(sampled_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text
FROM sensor_samples
