WITH eligible AS {eligible_applications}, medians AS (
    SELECT organization_type, median(amt_income_total) AS new_inc_by_org
    FROM eligible
    GROUP BY organization_type
)
SELECT sk_id_curr, organization_type, new_inc_by_org
FROM eligible LEFT JOIN medians USING (organization_type)
