WITH yearly AS (
    SELECT
        district,
        billing_year,
        coalesce(sum(sum), 0)::DECIMAL(28, 2) AS revenue,
        count(DISTINCT user_id) AS payers
    FROM payments JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT
    this.*,
    this.revenue / this.payers AS revenue_per_payer,
    this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.billing_year), 0) AS year_share,
    this.revenue / nullif(earlier.revenue, 0) AS growth_factor
FROM yearly AS this
LEFT JOIN yearly AS earlier
    ON earlier.district IS NOT DISTINCT FROM this.district
    AND earlier.billing_year = this.billing_year - 1
