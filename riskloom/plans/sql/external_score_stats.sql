WITH scores AS (
    SELECT *, avg(score) OVER (PARTITION BY sk_id_curr) AS centre
    FROM (
        SELECT sk_id_curr, unnest([ext_source_1, ext_source_2, ext_source_3]) AS score
        FROM {clean_applications}
    )
)
SELECT
    sk_id_curr,
    exp(avg(ln(CASE WHEN score > 0 THEN score END))) AS new_ext_sources_geo,
    avg(abs(score - centre)) AS new_ext_sources_mad,
    max(score) AS new_ext_sources_max,
    avg(score) AS new_ext_sources_mean,
    median(score) AS new_ext_sources_median,
    min(score) AS new_ext_sources_min,
    product(score) AS new_ext_sources_prod,
    stddev_samp(score) AS new_ext_sources_std
FROM scores
GROUP BY sk_id_curr
