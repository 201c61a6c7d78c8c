-- The share of every level in each applicant's history rows, zeros included.
WITH sources (table_name, block, prefix) AS (
    VALUES
        ('bureau', 'bureau', 'buro'),
        ('previous_application', 'previous', 'prev'),
        ('pos_cash_balance', 'pos_cash', 'pos')
)
SELECT
    block,
    sk_id_curr,
    prefix || '_' || column_name || '_' || category || '_mean' AS feature,
    avg(indicator) AS share
FROM {level_indicators} JOIN sources USING (table_name)
GROUP BY ALL
