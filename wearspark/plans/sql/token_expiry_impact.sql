-- Fetch runs blocked by an expired token (local run date after the expiry date), per wearer.
SELECT r.subject_id,
       CAST(any_value(w.token_expires_on) AS DATE) AS token_expires_on,
       COUNT(*) AS blocked_runs,
       MIN(r.triggered_at) AS first_blocked_at,
       COUNT(DISTINCT CAST(timezone('America/Los_Angeles', r.triggered_at) AS DATE)) AS days_blocked
FROM fetch_runs r JOIN wearers w ON r.subject_id = w.subject_id
WHERE CAST(timezone('America/Los_Angeles', r.triggered_at) AS DATE) > CAST(w.token_expires_on AS DATE)
GROUP BY r.subject_id
