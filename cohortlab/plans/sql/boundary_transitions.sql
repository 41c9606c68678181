-- boundary_transitions: poor (< 15 of 30) and good (> 24 of 30) before and after, and moves from poor to good.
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
docs AS (
  SELECT manifest_id, kind AS doc_kind, body, from_json(json_extract(body, '$.IDs'), '["VARCHAR"]') AS ids
  FROM design_manifests WHERE kind IN ('manipulations', 'bbvs', 'cbvs')
),
name_lists AS (
  SELECT manifest_id, 'manipulation' AS kind, 'Manipulation flags' AS field, 0 AS base,
         from_json(json_extract(body, '$.Manipulations'), '["VARCHAR"]') AS names
  FROM docs WHERE doc_kind = 'manipulations'
  UNION ALL
  SELECT manifest_id, 'known', 'BBV flags', 0,
         coalesce(from_json(json_extract(body, '$.BBVs.known'), '["VARCHAR"]'), [])
  FROM docs WHERE doc_kind = 'bbvs'
  UNION ALL
  SELECT manifest_id, 'discovered', 'BBV flags',
         len(coalesce(from_json(json_extract(body, '$.BBVs.known'), '["VARCHAR"]'), [])),
         coalesce(from_json(json_extract(body, '$.BBVs.discovered'), '["VARCHAR"]'), [])
  FROM docs WHERE doc_kind = 'bbvs'
  UNION ALL
  SELECT manifest_id, 'covariate', 'CBV values', 0, from_json(json_extract(body, '$.CBVs'), '["VARCHAR"]')
  FROM docs WHERE doc_kind = 'cbvs'
),
names AS (
  SELECT manifest_id, kind, field, unnest(names) AS factor, base + generate_subscripts(names, 1) - 1 AS factor_pos
  FROM name_lists
),
arrays AS (
  SELECT n.manifest_id, n.kind, n.factor, n.factor_pos, d.ids,
         json_extract(d.body, '$."' || n.field || '"."' || n.factor || '"') AS arr
  FROM names n JOIN docs d ON d.manifest_id = n.manifest_id
),
misaligned AS (
  SELECT DISTINCT manifest_id FROM arrays
  WHERE arr IS NULL OR json_type(arr) <> 'ARRAY' OR json_array_length(arr) <> coalesce(len(ids), 0)
),
factor_rows AS (
  SELECT unnest(ids) AS participant_id, generate_subscripts(ids, 1) AS i, factor, kind, factor_pos,
         CASE WHEN kind <> 'covariate' THEN from_json(arr, '["BOOLEAN"]') END AS flags,
         CASE WHEN kind = 'covariate' THEN from_json(arr, '["DOUBLE"]') END AS vals
  FROM arrays WHERE manifest_id NOT IN (SELECT manifest_id FROM misaligned)
),
factors AS (
  SELECT participant_id, factor, kind, CAST(min(factor_pos) AS INT) AS factor_pos, flags[i] AS flag, vals[i] AS value
  FROM factor_rows GROUP BY participant_id, factor, kind, flags[i], vals[i]
),
grouped AS (
  SELECT o.participant_id, f.factor, CASE WHEN f.flag THEN 'treatment' ELSE 'control' END AS grp, o.pre, o.post
  FROM outcomes o JOIN factors f ON f.participant_id = o.participant_id
  WHERE f.kind IN ('manipulation', 'known', 'discovered') AND f.flag IS NOT NULL
),
axis AS (
  SELECT DISTINCT f.factor, g.grp FROM factors f, (VALUES ('treatment'), ('control')) g(grp)
  WHERE f.kind IN ('manipulation', 'known', 'discovered')
),
members AS (
  SELECT factor, grp, pre, post FROM grouped
  UNION ALL
  SELECT 'all', 'all', pre, post FROM outcomes
),
groups AS (SELECT factor, grp FROM axis UNION ALL SELECT 'all', 'all'),
counted AS (
  SELECT g.factor, g.grp, count(m.pre) AS n,
         count(*) FILTER (WHERE m.pre < 15) AS poor_before, count(*) FILTER (WHERE m.pre > 24) AS good_before,
         count(*) FILTER (WHERE m.post < 15) AS poor_after, count(*) FILTER (WHERE m.post > 24) AS good_after,
         count(*) FILTER (WHERE m.pre < 15 AND m.post > 24) AS moved
  FROM groups g LEFT JOIN members m ON m.factor = g.factor AND m.grp = g.grp
  GROUP BY g.factor, g.grp
)
SELECT factor, grp, CAST(n AS BIGINT) AS n, CAST(poor_before AS BIGINT) AS poor_before,
       CAST(good_before AS BIGINT) AS good_before, CAST(poor_after AS BIGINT) AS poor_after,
       CAST(good_after AS BIGINT) AS good_after, CAST(moved AS BIGINT) AS moved,
       moved / nullif(poor_before, 0) AS share
FROM counted
