-- clean_directory: four directory columns of the cleaned roster with the first reject reason that applies.
WITH stripped AS (
  SELECT nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') AS code,
         nullif(regexp_replace(national_id, '^\s+|\s+$', '', 'g'), '') AS national_id,
         nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
         nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
         nullif(regexp_replace(org_no, '^\s+|\s+$', '', 'g'), '') AS org_no,
         nullif(regexp_replace(org_unit, '^\s+|\s+$', '', 'g'), '') AS org_unit,
         nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
         nullif(regexp_replace(contractor, '^\s+|\s+$', '', 'g'), '') AS contractor,
         nullif(regexp_replace(division, '^\s+|\s+$', '', 'g'), '') AS division,
         nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '') AS region
  FROM staff_roster
),
roster AS (SELECT DISTINCT * FROM stripped WHERE contractor IS DISTINCT FROM 'Ja')
SELECT first_name, last_name, code AS account, org_unit AS department,
       CASE WHEN first_name IS NULL OR last_name IS NULL OR code IS NULL OR org_unit IS NULL THEN 'null'
            WHEN org_unit = '-' THEN 'dash'
            WHEN length(code) <> 5 THEN 'account_length' END AS reason
FROM roster
