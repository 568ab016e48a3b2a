-- Hourly mean (exact, rounded half up), maximum and minimum heart rate per wearer and load.
WITH body AS (
    SELECT subject_id, load_timestamp, CAST(load_json AS JSON) AS j
    FROM device_landing
    WHERE record_type = 'heartrate' AND json_valid(load_json)
), sample AS (
    SELECT subject_id, load_timestamp,
           TRY_CAST(json_extract_string(j, '$."activities-heart"[0].dateTime') AS DATE) AS day,
           unnest(json_extract(j, '$."activities-heart-intraday".dataset[*]')) AS x
    FROM body
), typed AS (
    SELECT subject_id, load_timestamp,
           CAST(day AS TIMESTAMP) + to_hours(CAST(split_part(json_extract_string(x, '$.time'), ':', 1) AS BIGINT) + 1) AS recorded_time,
           CAST(json_extract_string(x, '$.value') AS DECIMAL(38, 8)) AS bpm
    FROM sample
)
SELECT subject_id, load_timestamp, recorded_time,
       CAST(CAST((200 * CAST(SUM(bpm) * 100000000 AS HUGEINT) + COUNT(bpm) * 100000000) // (2 * COUNT(bpm) * 100000000) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS avg_heartrate,
       CAST(MAX(bpm) AS DECIMAL(20, 8)) AS max_heartrate,
       CAST(MIN(bpm) AS DECIMAL(20, 8)) AS min_heartrate
FROM typed
GROUP BY ALL
