-- One typed nightly summary per wearer and night from its latest good,
-- non-empty sleep body.
WITH body AS (
    SELECT DISTINCT run_id, subject_id, load_timestamp, load_json
    FROM device_landing WHERE record_type = 'sleep' AND json_valid(load_json)
), j AS (
    SELECT run_id, subject_id, load_timestamp, CAST(load_json AS JSON) AS b FROM body
), good AS (
    SELECT *, TRY_CAST(json_extract_string(b, '$.sleep[0].dateOfSleep') AS DATE) AS recorded_date
    FROM j WHERE json_extract(b, '$.errors') IS NULL AND json_array_length(json_extract(b, '$.sleep')) > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, recorded_date ORDER BY load_timestamp DESC, run_id DESC) AS rn
    FROM good
)
SELECT subject_id, recorded_date,
       CAST(TRY_CAST(json_extract_string(b, '$.sleep[0].duration') AS BIGINT) // 60000 AS INTEGER) AS duration,
       TRY_CAST(json_extract_string(b, '$.sleep[0].efficiency') AS SMALLINT) AS efficiency,
       TRY_CAST(json_extract_string(b, '$.sleep[0].endTime') AS TIMESTAMP) AS sleep_end_time,
       TRY_CAST(json_extract_string(b, '$.sleep[0].isMainSleep') AS BOOLEAN) AS is_main_sleep,
       TRY_CAST(json_extract_string(b, '$.sleep[0].minutesAfterWakeup') AS SMALLINT) AS minutes_after_wakeup,
       TRY_CAST(json_extract_string(b, '$.sleep[0].minutesAsleep') AS SMALLINT) AS minutes_asleep,
       TRY_CAST(json_extract_string(b, '$.sleep[0].minutesAwake') AS SMALLINT) AS minutes_awake,
       TRY_CAST(json_extract_string(b, '$.sleep[0].minutesToFallAsleep') AS SMALLINT) AS minutes_to_fall_asleep,
       TRY_CAST(json_extract_string(b, '$.sleep[0].startTime') AS TIMESTAMP) AS sleep_start_time,
       TRY_CAST(json_extract_string(b, '$.sleep[0].timeInBed') AS SMALLINT) AS minutes_in_bed,
       TRY_CAST(json_extract_string(b, '$.summary.totalMinutesAsleep') AS SMALLINT) AS total_minutes_asleep,
       TRY_CAST(json_extract_string(b, '$.summary.totalSleepRecords') AS SMALLINT) AS total_sleep_records,
       TRY_CAST(json_extract_string(b, '$.summary.totalTimeInBed') AS SMALLINT) AS total_time_in_bed,
       json_extract_string(b, '$.sleep[0].logId') AS log_id,
       load_timestamp
FROM ranked WHERE rn = 1
