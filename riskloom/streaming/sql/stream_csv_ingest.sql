SELECT
    file_name,
    status,
    count(*) AS n_records,
    min(line_no) AS first_line,
    max(line_no) AS last_line,
    coalesce(sum(amt_credit), 0) AS amt_credit_sum
FROM {csv_ingest} JOIN application_csv USING (line_id)
GROUP BY file_name, status
