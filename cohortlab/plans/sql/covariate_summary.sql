-- covariate_summary: count and share per binary background variable; median, mean, min and max per covariate.
WITH docs AS (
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
)
SELECT factor AS name, kind, CAST(count(flag) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE flag) AS BIGINT) AS n_true,
       count(*) FILTER (WHERE flag) / nullif(count(flag), 0) AS share,
       CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max
FROM factors WHERE kind IN ('known', 'discovered') GROUP BY factor, kind
UNION ALL
SELECT factor, kind, CAST(count(value) AS BIGINT), NULL, NULL, median(value), avg(value), min(value), max(value)
FROM factors WHERE kind = 'covariate' GROUP BY factor, kind
