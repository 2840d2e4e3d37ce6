-- The accounts whose history is broken.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
), chained AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS ends,
        lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date, end_date NULLS LAST) AS next_start
    FROM dated
    WHERE account_id IS NOT NULL
)
SELECT account_id,
    count(*) AS n_versions,
    count(*) FILTER (iscurrent = 1) AS n_current,
    count(*) FILTER ((iscurrent = 1) <> (end_date IS NULL)) AS n_bad_flags,
    count(*) FILTER (ends < start_date) AS n_backward,
    count(*) FILTER (ends < next_start) AS n_gaps,
    count(*) FILTER (ends > next_start) AS n_overlaps
FROM chained
GROUP BY account_id
HAVING n_current <> 1 OR n_bad_flags + n_backward + n_gaps + n_overlaps > 0
