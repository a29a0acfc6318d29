WITH hub AS (SELECT DISTINCT user_id FROM in_runs WHERE user_id IS NOT NULL),
findings (user_id, finding) AS (
    SELECT user_id, 'no_hub' FROM sat_user_stored ANTI JOIN hub USING (user_id)
    UNION ALL
    SELECT user_id, 'no_satellite' FROM hub ANTI JOIN sat_user_stored USING (user_id)
    UNION ALL
    SELECT user_id, 'repeated'
    FROM (FROM sat_user_stored EXCEPT ALL SELECT DISTINCT * FROM sat_user_stored)
    UNION ALL
    SELECT user_id, 'no_load_date' FROM sat_user_stored WHERE load_date IS NULL
    UNION ALL
    SELECT user_id, 'ambiguous_load'
    FROM sat_user_stored
    WHERE load_date IS NOT NULL
    QUALIFY count(DISTINCT [phone]) OVER (PARTITION BY user_id, load_date) > 1
)
SELECT user_id, finding, count(*) AS row_count FROM findings GROUP BY ALL
