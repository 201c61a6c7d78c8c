WITH cells AS (
    SELECT
        feature AS curve,
        target,
        IF(feature = 'days_employed', nullif(value, 365243), value) AS score
    FROM {stored_cells}
), scored AS (
    SELECT * FROM cells WHERE target IS NOT NULL AND score IS NOT NULL
), gaps AS (
    SELECT curve, count(target) FILTER (WHERE score IS NULL) AS n_missing FROM cells GROUP BY curve
)
SELECT
    curve AS feature,
    coalesce(n_positive, 0) AS n_positive,
    coalesce(n_negative, 0) AS n_negative,
    n_missing,
    auc
FROM gaps LEFT JOIN {curve_aucs} USING (curve)
