WITH binned AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY feature ORDER BY feature_value NULLS LAST, sk_id_curr) - 1)
            // greatest(1, least(50, count(*) OVER (PARTITION BY feature) // 10)) AS bin
    FROM {shap_dependence}
), per_bin AS (
    SELECT
        feature_rank,
        binned.feature,
        other.feature AS partner,
        CASE
            WHEN max(value) - min(value) >= 1e-9
                AND max(attribution) FILTER (WHERE value IS NOT NULL)
                    - min(attribution) FILTER (WHERE value IS NOT NULL) >= 1e-9
            THEN abs(corr(value, attribution))
            ELSE 0
        END AS part
    FROM binned JOIN {stored_cells} AS other USING (sk_id_curr)
    WHERE other.feature != binned.feature
    GROUP BY feature_rank, binned.feature, other.feature, bin
), strongest AS (
    SELECT feature_rank, feature, partner, sum(part) AS strength
    FROM per_bin
    GROUP BY feature_rank, feature, partner
    QUALIFY strength >= max(strength) OVER (PARTITION BY feature) - 1e-9
)
SELECT * FROM strongest QUALIFY partner = min(partner) OVER (PARTITION BY feature)
