-- align_attributes: per ID on either side, its counts among result files and design IDs, and the status.
WITH lhs AS (SELECT participant_id, count(*) AS n FROM result_matrices GROUP BY participant_id),
rhs AS (
  SELECT id AS participant_id, count(*) AS n
  FROM (SELECT unnest(from_json(json_extract(body, '$.IDs'), '["VARCHAR"]')) AS id
        FROM design_manifests WHERE kind = 'ids')
  WHERE id IS NOT NULL GROUP BY id
)
SELECT coalesce(l.participant_id, r.participant_id) AS participant_id,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_left, CAST(coalesce(r.n, 0) AS BIGINT) AS n_right,
       CASE WHEN coalesce(l.n, 0) > 1 OR coalesce(r.n, 0) > 1 THEN 'duplicate'
            WHEN l.n IS NULL THEN 'missing_left'
            WHEN r.n IS NULL THEN 'missing_right'
            ELSE 'ok' END AS status
FROM lhs l FULL OUTER JOIN rhs r ON l.participant_id = r.participant_id
