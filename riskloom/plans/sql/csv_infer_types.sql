WITH records AS {csv_records}, header AS (
    SELECT
        file_name,
        len(fields) AS width,
        unnest(fields) AS column_name,
        generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM records
    WHERE line_no = 1
), cells AS (
    SELECT header.file_name, column_name, column_no, line_id, fields[column_no] AS cell
    FROM header
    LEFT JOIN records
        ON records.file_name = header.file_name AND line_no != 1 AND len(fields) <= width
)
SELECT
    file_name,
    column_name,
    column_no,
    CASE
        WHEN count(cell) = 0 THEN 'double'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+'))
            AND count(TRY_CAST(cell AS BIGINT)) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_present,
    count(line_id) - count(cell) AS n_missing
FROM cells
GROUP BY file_name, column_name, column_no
