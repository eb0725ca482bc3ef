WITH acts AS (
  SELECT release_id, released_at, model_version FROM model_releases WHERE action IN ('activate', 'rollback')
),
reqs AS (SELECT seq, received_at FROM api_requests WHERE path IN ('/recommendation', '/predict'))
SELECT r.seq, r.received_at,
  (SELECT a.model_version FROM acts a WHERE a.released_at <= r.received_at ORDER BY a.released_at DESC, a.release_id DESC LIMIT 1) AS active_version
FROM reqs r
