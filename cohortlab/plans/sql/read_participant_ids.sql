-- read_participant_ids: distinct stripped IDs of the 'ids' manifests with the position of their first occurrence.
WITH docs AS (
  SELECT manifest_id, from_json(json_extract(body, '$.IDs'), '["VARCHAR"]') AS ids
  FROM design_manifests WHERE kind = 'ids'
),
entries AS (
  SELECT manifest_id, unnest(ids) AS raw, generate_subscripts(ids, 1) AS i FROM docs
),
placed AS (
  SELECT regexp_replace(raw, '^\s+|\s+$', '', 'g') AS participant_id,
         row_number() OVER (ORDER BY manifest_id, i) - 1 AS pos
  FROM entries
)
SELECT participant_id, CAST(min(pos) AS BIGINT) AS pos
FROM placed WHERE participant_id IS NOT NULL GROUP BY participant_id
