-- Hourly mean METs (exact mean, rounded half up) and calorie totals (each sample
-- first rounded to 3 decimals) per wearer and load.
WITH body AS (
    SELECT subject_id, load_timestamp, CAST(load_json AS JSON) AS j
    FROM device_landing
    WHERE record_type = 'calories' AND json_valid(load_json)
), sample AS (
    SELECT subject_id, load_timestamp,
           TRY_CAST(json_extract_string(j, '$."activities-calories"[0].dateTime') AS DATE) AS day,
           unnest(json_extract(j, '$."activities-calories-intraday".dataset[*]')) AS x
    FROM body
), typed AS (
    SELECT subject_id, load_timestamp,
           CAST(day AS TIMESTAMP) + to_hours(CAST(split_part(json_extract_string(x, '$.time'), ':', 1) AS BIGINT) + 1) AS recorded_time,
           CAST(json_extract_string(x, '$.mets') AS BIGINT) AS mets,
           ROUND(CAST(json_extract_string(x, '$.value') AS DECIMAL(38, 18)), 3) AS cal
    FROM sample
)
SELECT subject_id, load_timestamp, recorded_time,
       CAST(CAST((200 * CAST(SUM(mets) AS HUGEINT) + COUNT(mets)) // (2 * COUNT(mets)) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_mets,
       CAST(ROUND(SUM(cal), 2) AS DECIMAL(20, 2)) AS sum_calories
FROM typed
GROUP BY ALL
