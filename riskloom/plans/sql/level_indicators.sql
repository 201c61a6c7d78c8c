-- Per table row with an applicant, a 0/1 indicator for every level of every string column.
SELECT
    table_name,
    sk_id_curr,
    column_name,
    levels.category,
    (cells.category = levels.category)::INTEGER AS indicator
FROM {category_cells} AS cells JOIN {category_vocabulary} AS levels USING (table_name, column_name)
WHERE sk_id_curr IS NOT NULL
