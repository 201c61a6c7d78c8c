-- The code of each level, by its first appearance in the caller's table `known`.
SELECT
    column_name,
    category,
    (row_number() OVER (PARTITION BY column_name ORDER BY min(sk_id_curr)) - 1)::INTEGER AS code
FROM known UNPIVOT (category FOR column_name IN (code_gender, flag_own_car, flag_own_realty))
GROUP BY column_name, category
