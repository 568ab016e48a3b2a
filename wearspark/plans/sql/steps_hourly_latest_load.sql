-- Hourly steps from the latest good steps body of each wearer and recorded day.
WITH body AS (
    SELECT DISTINCT run_id, subject_id, load_timestamp, load_json
    FROM device_landing
    WHERE record_type = 'steps' AND json_valid(load_json)
), good AS (
    SELECT run_id, subject_id, load_timestamp, CAST(load_json AS JSON) AS j,
           TRY_CAST(json_extract_string(CAST(load_json AS JSON), '$."activities-steps"[0].dateTime') AS DATE) AS day
    FROM body
    WHERE json_extract(CAST(load_json AS JSON), '$.errors') IS NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY load_timestamp DESC, run_id DESC) AS rn
    FROM good WHERE day IS NOT NULL
), sample AS (
    SELECT subject_id, load_timestamp, day, unnest(json_extract(j, '$."activities-steps-intraday".dataset[*]')) AS x
    FROM ranked WHERE rn = 1
)
SELECT subject_id,
       CAST(day AS TIMESTAMP) + to_hours(CAST(split_part(json_extract_string(x, '$.time'), ':', 1) AS BIGINT) + 1) AS recorded_time,
       CAST(SUM(CAST(CAST(json_extract_string(x, '$.value') AS DECIMAL(38, 18)) AS BIGINT)) AS BIGINT) AS num_steps,
       load_timestamp
FROM sample
GROUP BY ALL
