-- Hourly distance in metres (exact kilometre sum times 1000, rounded) per wearer and load.
WITH body AS (
    SELECT subject_id, load_timestamp, CAST(load_json AS JSON) AS j
    FROM device_landing
    WHERE record_type = 'distance' AND json_valid(load_json)
), sample AS (
    SELECT subject_id, load_timestamp,
           TRY_CAST(json_extract_string(j, '$."activities-distance"[0].dateTime') AS DATE) AS day,
           unnest(json_extract(j, '$."activities-distance-intraday".dataset[*]')) AS x
    FROM body
)
SELECT subject_id, load_timestamp,
       CAST(day AS TIMESTAMP) + to_hours(CAST(split_part(json_extract_string(x, '$.time'), ':', 1) AS BIGINT) + 1) AS recorded_time,
       CAST(ROUND(SUM(CAST(json_extract_string(x, '$.value') AS DECIMAL(38, 18))) * 1000, 2) AS DECIMAL(30, 2)) AS distance_meters
FROM sample
GROUP BY ALL
