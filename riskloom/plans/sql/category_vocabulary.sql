WITH cells AS {category_cells}, counted AS (
    SELECT table_name, column_name, category, 1 AS n FROM cells
    UNION ALL
    SELECT DISTINCT table_name, column_name, 'nan', 0 FROM cells
)
SELECT
    table_name,
    column_name,
    category,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY category = 'nan', category
    )::INTEGER - 1 AS category_no,
    sum(n)::BIGINT AS n_rows
FROM counted
GROUP BY table_name, column_name, category
