-- Distinct listed responses pivoted to typed answer columns; unanswered questions stay NULL.
WITH r AS (
    SELECT DISTINCT subject_id, form_id, fetched_at, response_json FROM form_responses
), p AS (
    SELECT *, CAST(response_json AS JSON) AS j FROM r
), a AS (
    SELECT subject_id, form_id, fetched_at, response_json,
           unnest(map_values(CAST(json_extract(j, '$.answers') AS MAP(VARCHAR, JSON)))) AS ans
    FROM p
), q AS (
    SELECT DISTINCT form_id, question_id, target_column FROM form_questions WHERE target_column IS NOT NULL
), m AS (
    SELECT a.subject_id, a.form_id, a.fetched_at, a.response_json, q.target_column,
           json_extract_string(ans, '$.textAnswers.answers[0].value') AS v0,
           json_array_length(json_extract(ans, '$.textAnswers.answers')) AS nv
    FROM a JOIN q ON a.form_id = q.form_id AND json_extract_string(ans, '$.questionId') = q.question_id
), piv AS (
    SELECT subject_id, form_id, fetched_at, response_json,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'motivated_level') AS motivated_level,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'happiness_level') AS happiness_level,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'tiredness_level') AS tiredness_level,
           first(nv = 2 OR COALESCE(v0 = 'Breakfast', false)) FILTER (WHERE target_column = 'meals_yday') AS breakfast_yday,
           first(nv = 2 OR NOT COALESCE(v0 = 'Breakfast', false)) FILTER (WHERE target_column = 'meals_yday') AS lunch_yday,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'snack_amount_yday') AS snack_amount_yday,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'minutes_assignments_yday') AS minutes_assignments_yday,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'minutes_self_study_yday') AS minutes_self_study_yday,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'minutes_job_hunting_yday') AS minutes_job_hunting_yday,
           first(TRY_CAST(trim(v0) AS SMALLINT)) FILTER (WHERE target_column = 'minutes_exercises_yday') AS minutes_exercises_yday
    FROM m GROUP BY ALL
)
SELECT p.subject_id, json_extract_string(p.j, '$.responseId') AS response_id, p.fetched_at,
       CAST(json_extract_string(p.j, '$.lastSubmittedTime') AS TIMESTAMPTZ) AS last_submitted_time,
       CAST(timezone('America/Los_Angeles', CAST(json_extract_string(p.j, '$.lastSubmittedTime') AS TIMESTAMPTZ)) AS DATE) AS recorded_date,
       motivated_level, happiness_level, tiredness_level, breakfast_yday, lunch_yday, snack_amount_yday,
       minutes_assignments_yday, minutes_self_study_yday, minutes_job_hunting_yday, minutes_exercises_yday
FROM p LEFT JOIN piv USING (subject_id, form_id, fetched_at, response_json)
