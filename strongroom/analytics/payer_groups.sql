WITH RECURSIVE pairs AS (
    SELECT DISTINCT user_id, account FROM cleaned WHERE user_id IS NOT NULL AND account IS NOT NULL
),
-- The smallest id spreads from user to account to user until nobody learns a smaller one.
labels (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM pairs
    UNION ALL
    SELECT pairs.user_id, min(offer)
    FROM (
        SELECT account, min(group_id) AS offer FROM labels JOIN pairs USING (user_id) GROUP BY ALL
    )
    JOIN pairs USING (account)
    JOIN recurring.labels AS known ON known.user_id = pairs.user_id AND offer < known.group_id
    GROUP BY pairs.user_id
),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT user_id) AS group_users,
        count(DISTINCT account) AS group_accounts
    FROM labels JOIN pairs USING (user_id)
    GROUP BY group_id
)
SELECT * FROM labels JOIN sizes USING (group_id)
