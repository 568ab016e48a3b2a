-- Recorded days with two or more distinct good bodies, and how many distinct texts.
WITH dated AS ({landing_latest_documents_bodies})
SELECT subject_id, record_type, recorded_date,
       COUNT(*) AS loads,
       COUNT(DISTINCT load_json) AS distinct_bodies,
       MIN(load_timestamp) AS first_load,
       MAX(load_timestamp) AS last_load
FROM dated WHERE recorded_date IS NOT NULL
GROUP BY subject_id, record_type, recorded_date
HAVING COUNT(*) >= 2
