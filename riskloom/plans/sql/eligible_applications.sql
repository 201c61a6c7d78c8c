-- The cleaned applications that are modelled.
SELECT * FROM {clean_applications} WHERE code_gender IS DISTINCT FROM 'XNA'
