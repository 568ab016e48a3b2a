-- Each distinct parseable sleep body flattened: first-log fields and day totals as text.
WITH body AS (
    SELECT DISTINCT run_id, subject_id, load_timestamp, load_json
    FROM device_landing
    WHERE record_type = 'sleep' AND json_valid(load_json)
), j AS (
    SELECT run_id, subject_id, load_timestamp, CAST(load_json AS JSON) AS b FROM body
)
SELECT subject_id, run_id, load_timestamp,
       TRY_CAST(json_extract_string(b, '$.sleep[0].dateOfSleep') AS DATE) AS date_of_sleep,
       json_extract_string(b, '$.sleep[0].duration') AS duration,
       json_extract_string(b, '$.sleep[0].efficiency') AS efficiency,
       json_extract_string(b, '$.sleep[0].endTime') AS end_time,
       json_extract_string(b, '$.sleep[0].isMainSleep') AS is_main_sleep,
       json_extract_string(b, '$.sleep[0].logId') AS log_id,
       json_extract_string(b, '$.sleep[0].minutesAfterWakeup') AS minutes_after_wakeup,
       json_extract_string(b, '$.sleep[0].minutesAsleep') AS minutes_asleep,
       json_extract_string(b, '$.sleep[0].minutesAwake') AS minutes_awake,
       json_extract_string(b, '$.sleep[0].minutesToFallAsleep') AS minutes_to_fall_asleep,
       json_extract_string(b, '$.sleep[0].startTime') AS start_time,
       json_extract_string(b, '$.sleep[0].timeInBed') AS time_in_bed,
       json_extract_string(b, '$.summary.totalMinutesAsleep') AS total_minutes_asleep,
       json_extract_string(b, '$.summary.totalSleepRecords') AS total_sleep_records,
       json_extract_string(b, '$.summary.totalTimeInBed') AS total_time_in_bed
FROM j
