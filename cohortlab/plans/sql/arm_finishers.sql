-- arm_finishers: each arm's finishers and their number.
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
skills AS (
  SELECT skill, skill_pos, competency, competency_pos FROM curriculum WHERE module = 'awareness'
),
questions AS (
  SELECT skill, skill_pos, s AS session, skill || '_Q' || CAST(s AS VARCHAR) AS title
  FROM skills, range(1, 4) r(s)
),
firsts AS (
  SELECT a.participant_id, q.skill, q.session, coalesce(a.correct, false) AS correct, a.ts AS first_ts
  FROM attempts a JOIN questions q ON a.activity = q.title
  WHERE a.attempt = 1
  QUALIFY row_number() OVER (PARTITION BY a.participant_id, q.skill, q.session
                             ORDER BY a.ts NULLS LAST, a.row_id) = 1
),
people AS (SELECT DISTINCT participant_id FROM attempts),
grid AS (
  SELECT p.participant_id, q.skill, q.session,
         f.participant_id IS NOT NULL AS answered,
         coalesce(f.correct, false) AS correct, f.first_ts
  FROM people p CROSS JOIN questions q
  LEFT JOIN firsts f ON f.participant_id = p.participant_id AND f.skill = q.skill AND f.session = q.session
),
progress AS (
  SELECT participant_id, CAST(count(*) FILTER (WHERE answered) AS BIGINT) AS n_answered,
         count(*) FILTER (WHERE answered) > 0 AS started,
         count(*) FILTER (WHERE answered) = (SELECT count(*) FROM questions) AS finished,
         min(first_ts) FILTER (WHERE answered) AS first_ts,
         max(first_ts) FILTER (WHERE answered) AS last_ts
  FROM grid GROUP BY participant_id
),
membership AS (SELECT DISTINCT arm, participant_id FROM attempts),
last_wrong AS (
  SELECT participant_id, skill, CAST(coalesce(max(session) FILTER (WHERE NOT correct), 0) AS INTEGER) AS last_wrong
  FROM grid GROUP BY participant_id, skill
),
scores AS (
  SELECT lw.participant_id, s AS session, CAST(count(*) FILTER (WHERE lw.last_wrong < s) AS INTEGER) AS score
  FROM last_wrong lw, range(1, 4) r(s) GROUP BY lw.participant_id, s
),
outcomes AS (
  SELECT participant_id,
         max(score) FILTER (WHERE session = 1) AS pre,
         max(score) FILTER (WHERE session = 2) AS s2,
         max(score) FILTER (WHERE session = 3) AS post
  FROM scores GROUP BY participant_id
)
, f AS (SELECT m.arm, m.participant_id FROM membership m JOIN progress p USING (participant_id) WHERE p.finished)
SELECT arm, participant_id, CAST(count(*) OVER (PARTITION BY arm) AS BIGINT) AS n_finishers FROM f
