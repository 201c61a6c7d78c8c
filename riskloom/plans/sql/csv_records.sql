-- The fields of every non-empty line, unquoted and with missing ones as null.
-- A line with a stray or unclosed quote has no list at all.
WITH split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts
    FROM application_csv
    WHERE raw_line != ''
), unquoted AS (
    SELECT *, [IF(part LIKE '"%', replace(part[2:-2], '""', '"'), part) FOR part IN parts] AS texts
    FROM split
)
SELECT
    line_id,
    file_name,
    line_no,
    CASE WHEN array_to_string(parts, ',') = raw_line THEN list_transform(
        texts, lambda t: IF(t IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, t)
    ) END AS fields
FROM unquoted
