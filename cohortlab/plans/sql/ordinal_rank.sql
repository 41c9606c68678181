-- ordinal_rank: pre and post scores ranked densely on one scale of their distinct values.
WITH settled AS (
  SELECT participant_id, any_value(results) AS results, any_value(has_answered) AS has_answered
  FROM result_matrices GROUP BY participant_id
  HAVING count(DISTINCT {'f': finished, 's': n_sessions, 'k': n_skills, 'r': results, 'a': has_answered}) = 1
),
session_rows AS (
  SELECT participant_id, has_answered, unnest(results) AS cell_row, generate_subscripts(results, 1) AS i FROM settled
),
raw_cells AS (
  SELECT participant_id, i, has_answered[i] AS answered_row, unnest(cell_row) AS correct,
         generate_subscripts(cell_row, 1) AS j
  FROM session_rows
),
cells AS (
  SELECT participant_id, CAST(i AS INT) AS session, c.skill, correct, answered_row[j] AS answered
  FROM raw_cells JOIN curriculum c ON c.module = 'numeracy_study' AND c.skill_pos = j - 1
),
ids AS (
  SELECT DISTINCT regexp_replace(id, '^\s+|\s+$', '', 'g') AS participant_id
  FROM (SELECT unnest(from_json(json_extract(body, '$.IDs'), '["VARCHAR"]')) AS id
        FROM design_manifests WHERE kind = 'ids')
),
last_wrong AS (
  SELECT participant_id, skill, coalesce(max(CASE WHEN NOT coalesce(correct, false) THEN session END), 0) AS lw
  FROM cells WHERE participant_id IN (SELECT participant_id FROM ids WHERE participant_id IS NOT NULL)
  GROUP BY participant_id, skill
),
scores AS (
  SELECT participant_id,
         count(*) FILTER (WHERE lw < 1) AS s1, count(*) FILTER (WHERE lw < 2) AS s2,
         count(*) FILTER (WHERE lw < 3) AS s3, count(*) FILTER (WHERE lw < 4) AS s4
  FROM last_wrong GROUP BY participant_id
),
outcomes AS (
  SELECT participant_id, CAST(s1 AS INT) AS pre, CAST(s4 AS INT) AS post,
         CAST(dense_rank() OVER (ORDER BY s4, s3, s2) - 1 AS BIGINT) AS rank
  FROM scores
),
scale AS (
  SELECT v, CAST(dense_rank() OVER (ORDER BY v) - 1 AS BIGINT) AS r
  FROM (SELECT pre AS v FROM outcomes UNION SELECT post FROM outcomes)
)
SELECT o.participant_id, a.r AS pre_rank, b.r AS post_rank
FROM outcomes o JOIN scale a ON a.v = o.pre JOIN scale b ON b.v = o.post
