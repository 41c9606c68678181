-- time_on_task: capped time on task and number of long breaks per arm and participant.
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
),
gaps AS (
  SELECT arm, participant_id,
         epoch(ts) - epoch(lag(ts) OVER (PARTITION BY arm, participant_id ORDER BY ts, row_id)) AS gap
  FROM attempts WHERE ts IS NOT NULL
),
tot AS (
  SELECT arm, participant_id,
         CAST(coalesce(sum(CASE WHEN gap IS NOT NULL THEN least(gap, 300) END), 0) AS BIGINT) AS total_seconds,
         CAST(count(*) FILTER (WHERE gap > 300) AS BIGINT) AS breaks
  FROM gaps GROUP BY arm, participant_id
)
SELECT arm, participant_id, total_seconds, breaks FROM tot
