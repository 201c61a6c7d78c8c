SELECT
    sk_id_prev,
    nullif(IF(isnan(days_first_drawing), NULL, days_first_drawing), 365243) AS days_first_drawing,
    nullif(IF(isnan(days_first_due), NULL, days_first_due), 365243) AS days_first_due,
    nullif(IF(isnan(days_last_due_1st_version), NULL, days_last_due_1st_version), 365243)
        AS days_last_due_1st_version,
    nullif(IF(isnan(days_last_due), NULL, days_last_due), 365243) AS days_last_due,
    nullif(IF(isnan(days_termination), NULL, days_termination), 365243) AS days_termination
FROM previous_application
