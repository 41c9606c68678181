-- study_cohort_progress: correct and answered cell counts per participant, finished when all 120 are answered.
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
)
SELECT participant_id,
       CAST(count(*) FILTER (WHERE correct) AS BIGINT) AS n_correct,
       CASE WHEN count(answered) > 0 THEN CAST(count(*) FILTER (WHERE answered) AS BIGINT) END AS n_answered,
       CASE WHEN count(answered) > 0 THEN count(*) FILTER (WHERE answered) = 120 END AS finished
FROM cells GROUP BY participant_id
