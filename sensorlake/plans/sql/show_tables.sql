SELECT 'readings' AS table_name
