-- Latest good body per wearer, record type and recorded day, with load counts.
WITH body AS (
    SELECT DISTINCT run_id, record_type, subject_id, load_timestamp, load_json
    FROM device_landing WHERE json_valid(load_json)
), parsed AS (
    SELECT *, CAST(load_json AS JSON) AS j,
           CASE record_type WHEN 'steps' THEN 'steps' WHEN 'calories' THEN 'calories' WHEN 'distance' THEN 'distance'
                WHEN 'sedentary' THEN 'minutesSedentary' WHEN 'heartrate' THEN 'heart' END AS r
    FROM body
), dated AS (
    SELECT run_id, record_type, subject_id, load_timestamp, load_json,
           CASE WHEN record_type = 'sleep' THEN TRY_CAST(json_extract_string(j, '$.sleep[0].dateOfSleep') AS DATE)
                ELSE TRY_CAST(json_extract_string(j, '$."activities-' || r || '"[0].dateTime') AS DATE) END AS recorded_date
    FROM parsed WHERE json_extract(j, '$.errors') IS NULL
)
SELECT subject_id, record_type, recorded_date,
       MAX(load_timestamp) AS load_timestamp,
       arg_max(run_id, load_timestamp) AS run_id,
       COUNT(*) AS loads,
       MIN(load_timestamp) AS first_load
FROM dated WHERE recorded_date IS NOT NULL
GROUP BY subject_id, record_type, recorded_date
