WITH encoded (column_name, turn) AS (
    VALUES
        ('organization_type', 1), ('contract_kind', 2), ('education_level', 3),
        ('occupation_group', 4)
), slots AS (
    SELECT
        column_name, category, row_number() OVER (ORDER BY turn, category_no)::INTEGER - 1 AS slot
    FROM {category_vocabulary} JOIN encoded USING (column_name)
)
SELECT sk_id_curr, column_name, column_name || '_' || category AS feature, slot
FROM {category_cells} JOIN slots USING (column_name, category)
