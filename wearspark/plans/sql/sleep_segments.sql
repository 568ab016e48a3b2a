-- Sleep-stage timeline of the first log of each distinct parseable sleep body:
-- short wakes wholly inside a stage cut it into gaps and a tail (zero-length
-- pieces dropped) plus the wakes; stages holding no wake pass unchanged.
WITH body AS (
    SELECT DISTINCT run_id, subject_id, load_timestamp, load_json
    FROM device_landing
    WHERE record_type = 'sleep' AND json_valid(load_json)
), log AS (
    SELECT run_id, subject_id, load_timestamp, json_extract(CAST(load_json AS JSON), '$.sleep[0]') AS l
    FROM body
), raw_stage AS (
    SELECT run_id, subject_id, load_timestamp, json_extract_string(l, '$.logId') AS log_id,
           unnest(json_extract(l, '$.levels.data[*]')) AS x
    FROM log WHERE l IS NOT NULL
), raw_wake AS (
    SELECT run_id, json_extract_string(l, '$.logId') AS log_id,
           unnest(json_extract(l, '$.levels.shortData[*]')) AS x
    FROM log WHERE l IS NOT NULL
), stage AS (
    SELECT run_id, subject_id, load_timestamp, log_id,
           json_extract_string(x, '$.level') AS level,
           TRY_CAST(json_extract_string(x, '$.dateTime') AS TIMESTAMP) AS s,
           TRY_CAST(json_extract_string(x, '$.dateTime') AS TIMESTAMP)
               + to_seconds(TRY_CAST(json_extract_string(x, '$.seconds') AS BIGINT)) AS e,
           row_number() OVER () AS stage_id
    FROM raw_stage
), wake AS (
    SELECT run_id, log_id,
           json_extract_string(x, '$.level') AS level,
           TRY_CAST(json_extract_string(x, '$.dateTime') AS TIMESTAMP) AS s,
           TRY_CAST(json_extract_string(x, '$.dateTime') AS TIMESTAMP)
               + to_seconds(TRY_CAST(json_extract_string(x, '$.seconds') AS BIGINT)) AS e
    FROM raw_wake
), pair AS (
    SELECT stage.*, wake.level AS w_level, wake.s AS ws, wake.e AS we
    FROM stage JOIN wake
      ON stage.run_id = wake.run_id AND stage.log_id IS NOT DISTINCT FROM wake.log_id
     AND wake.s >= stage.s AND wake.e <= stage.e
), ordered AS (
    SELECT *,
           lag(we) OVER (PARTITION BY stage_id ORDER BY ws, we) AS prev_we,
           lead(ws) OVER (PARTITION BY stage_id ORDER BY ws, we) AS next_ws
    FROM pair
)
SELECT subject_id, load_timestamp, log_id, level, COALESCE(prev_we, s) AS start_time, ws AS end_time
FROM ordered WHERE COALESCE(prev_we, s) <> ws
UNION ALL
SELECT subject_id, load_timestamp, log_id, level, we, e
FROM ordered WHERE next_ws IS NULL AND we <> e
UNION ALL
SELECT subject_id, load_timestamp, log_id, w_level, ws, we FROM ordered
UNION ALL
SELECT subject_id, load_timestamp, log_id, level, s, e
FROM stage WHERE stage_id NOT IN (SELECT stage_id FROM pair)
