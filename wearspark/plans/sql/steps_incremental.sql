-- Hourly steps fact table after a first build over bodies landed before
-- 2023-03-15 and a second run over all bodies appending, per wearer, only hours
-- after the wearer's latest hour in the table (or after 2023-02-21 00:00).
WITH h AS ({steps_hourly}),
loads AS (
    SELECT DISTINCT subject_id, load_timestamp, load_date FROM device_landing WHERE record_type = 'steps'
), dated AS (
    SELECT h.*, loads.load_date FROM h JOIN loads USING (subject_id, load_timestamp)
), first_build AS (
    SELECT subject_id, recorded_time, num_steps FROM dated WHERE load_date < DATE '2023-03-15'
), mark AS (
    SELECT subject_id, MAX(recorded_time) AS mark FROM first_build GROUP BY subject_id
), second_run AS (
    SELECT d.subject_id, d.recorded_time, d.num_steps
    FROM dated d LEFT JOIN mark m ON d.subject_id = m.subject_id
    WHERE d.recorded_time > COALESCE(m.mark, TIMESTAMP '2023-02-21 00:00:00')
)
SELECT * FROM first_build
UNION ALL
SELECT * FROM second_run
