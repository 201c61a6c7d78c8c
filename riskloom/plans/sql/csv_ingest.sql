WITH records AS (
    SELECT
        *,
        [IF(regexp_full_match(f, '[+-]?[0-9]+'), f, NULL) FOR f IN fields] AS integers,
        [
            IF(
                regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(f AS DOUBLE)),
                f,
                NULL
            ) FOR f IN fields
        ] AS decimals
    FROM {csv_records}
    WHERE line_no != 1
), typed AS (
    SELECT
        line_id,
        TRY_CAST(integers[1] AS BIGINT) AS sk_id_curr,
        TRY_CAST(integers[2] AS INTEGER) AS target,
        fields[3] AS code_gender,
        fields[4] AS organization_type,
        TRY_CAST(integers[5] AS INTEGER) AS cnt_children,
        TRY_CAST(integers[6] AS INTEGER) AS days_birth,
        TRY_CAST(integers[7] AS INTEGER) AS days_employed,
        TRY_CAST(decimals[8] AS DOUBLE) AS amt_income_total,
        TRY_CAST(decimals[9] AS DOUBLE) AS amt_credit,
        TRY_CAST(decimals[10] AS DOUBLE) AS amt_annuity,
        TRY_CAST(decimals[11] AS DOUBLE) AS ext_source_2
    FROM records
), verdicts AS (
    SELECT
        line_id,
        CASE
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) > 11 THEN 'too_many_fields'
            WHEN list_count(fields[:2] || fields[5:]) > list_count([
                sk_id_curr, target, cnt_children, days_birth, days_employed, amt_income_total,
                amt_credit, amt_annuity, ext_source_2
            ]) THEN 'bad_number'
            WHEN sk_id_curr IS NULL THEN 'no_id'
            ELSE 'ok'
        END AS status
    FROM records JOIN typed USING (line_id)
)
SELECT verdicts.*, typed.* EXCLUDE (line_id)
FROM verdicts LEFT JOIN typed ON IF(status = 'ok', verdicts.line_id, NULL) = typed.line_id
