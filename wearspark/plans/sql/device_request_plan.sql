-- Each run's requested record types with load date, status and request path.
WITH item AS (
    SELECT r.run_id, r.subject_id, r.triggered_at, r.manual_date, w.token_expires_on,
           unnest(r.record_types) AS record_type,
           unnest(range(len(r.record_types))) AS position,
           list_position(list_transform(r.record_types, lambda t: t NOT IN ('sleep', 'steps', 'calories', 'distance', 'sedentary', 'heartrate')), true) AS first_unknown
    FROM fetch_runs r LEFT JOIN wearers w ON r.subject_id = w.subject_id
), dated AS (
    SELECT *, COALESCE(TRY_CAST(manual_date AS DATE),
                       CAST(CAST(timezone('America/Los_Angeles', triggered_at) AS DATE) - INTERVAL 1 DAY AS DATE)) AS load_date,
           COALESCE(CAST(timezone('America/Los_Angeles', triggered_at) AS DATE) > TRY_CAST(token_expires_on AS DATE), true) AS expired
    FROM item
), judged AS (
    SELECT *, CASE WHEN expired THEN 'access_token_expired'
                   WHEN first_unknown IS NOT NULL AND position + 1 > first_unknown THEN 'skipped'
                   WHEN record_type NOT IN ('sleep', 'steps', 'calories', 'distance', 'sedentary', 'heartrate') THEN 'invalid_record_type'
                   ELSE 'ok' END AS status
    FROM dated
)
SELECT run_id, CAST(position AS INTEGER) AS position, subject_id, record_type, load_date, status,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN record_type = 'sleep' THEN '/1.2/user/-/sleep/date/' || strftime(load_date, '%Y-%m-%d') || '.json'
            ELSE '/1/user/-/activities/' ||
                 CASE record_type WHEN 'sedentary' THEN 'minutesSedentary' WHEN 'heartrate' THEN 'heart' ELSE record_type END ||
                 '/date/' || strftime(load_date, '%Y-%m-%d') || '/1d.json' END AS path
FROM judged
