-- Seconds per stage level per hour end, log and load: each timeline piece gives
-- its whole length to the end of its start hour when it ends in the same hour,
-- else the part up to that hour end there and the rest to the end of its end hour.
WITH seg AS ({sleep_segments}),
marked AS (
    SELECT *, date_trunc('hour', start_time) + INTERVAL 1 HOUR AS hs,
              date_trunc('hour', end_time) + INTERVAL 1 HOUR AS he
    FROM seg
), part AS (
    SELECT subject_id, load_timestamp, log_id, level, hs AS recorded_time, epoch(end_time - start_time) AS secs
    FROM marked WHERE hs = he
    UNION ALL
    SELECT subject_id, load_timestamp, log_id, level, hs, epoch(hs - start_time) FROM marked WHERE hs <> he
    UNION ALL
    SELECT subject_id, load_timestamp, log_id, level, he, epoch(end_time - hs) FROM marked WHERE hs <> he
)
SELECT subject_id, load_timestamp, log_id, recorded_time,
       CAST(SUM(CASE WHEN level = 'light' THEN secs ELSE 0 END) AS DOUBLE) AS level_light,
       CAST(SUM(CASE WHEN level = 'rem' THEN secs ELSE 0 END) AS DOUBLE) AS level_rem,
       CAST(SUM(CASE WHEN level = 'deep' THEN secs ELSE 0 END) AS DOUBLE) AS level_deep,
       CAST(SUM(CASE WHEN level = 'wake' THEN secs ELSE 0 END) AS DOUBLE) AS level_wake
FROM part
GROUP BY ALL
