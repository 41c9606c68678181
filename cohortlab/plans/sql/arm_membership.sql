-- arm_membership: distinct (arm, participant) pairs of the answer log.
WITH dedup AS (
  SELECT * FROM attempt_log
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY entry_id) = 1
),
parsed AS (
  SELECT *, coalesce(
      try_strptime(regexp_replace(date_created, '^\s+|\s+$', '', 'g'), '%B %-d, %Y at %-I:%M %p UTC'),
      try_strptime(regexp_replace(date_created, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
      try_strptime(regexp_replace(date_created, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M')) AS t
  FROM dedup
),
attempts AS (
  SELECT entry_id AS row_id, arm,
         lower(regexp_replace(student_id, '^\s+|\s+$', '', 'g')) AS participant_id,
         CASE WHEN year(t) IN (1900, 2200) THEN NULL ELSE t END AS ts,
         activity_title AS activity, attempt_number AS attempt, correct, page_id,
         regexp_replace(section_slug, '^\s+|\s+$', '', 'g') AS section,
         feedback, student_response AS response
  FROM parsed
)
SELECT DISTINCT arm, participant_id FROM attempts
