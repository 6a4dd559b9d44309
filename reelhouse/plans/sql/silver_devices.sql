-- needs:
SELECT DISTINCT trim(dispositivo, ' ') AS device_type, CAST(NULL AS VARCHAR) AS operating_system
FROM raw_streaming_logs WHERE dispositivo IS NOT NULL
