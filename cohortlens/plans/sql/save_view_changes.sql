-- Saved views after applying the batch of edits in time order.
WITH c AS (
  SELECT trim(name) AS name, lower(op) AS op, config_json, changed_at, change_id FROM view_changes
), d AS (
  SELECT name, changed_at AS dt, change_id AS did,
         ROW_NUMBER() OVER (PARTITION BY name ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM c WHERE op = 'delete'
), ld AS (SELECT name, dt, did FROM d WHERE rn = 1),
s AS (
  SELECT c.* FROM c LEFT JOIN ld ON c.name = ld.name
  WHERE c.op = 'save' AND (ld.name IS NULL OR c.changed_at > ld.dt OR (c.changed_at = ld.dt AND c.change_id > ld.did))
), fs AS (
  SELECT name, changed_at, change_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY changed_at, change_id) AS rn FROM s) WHERE rn = 1
), ls AS (
  SELECT name, config_json FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY changed_at DESC, change_id DESC) AS rn FROM s) WHERE rn = 1
), names AS (
  SELECT name FROM saved_views UNION SELECT name FROM c
)
SELECT CASE WHEN v.id IS NOT NULL AND ld.name IS NULL THEN v.id ELSE fs.change_id END AS id,
       n.name,
       COALESCE(ls.config_json, v.config_json) AS config_json,
       CASE WHEN v.id IS NOT NULL AND ld.name IS NULL THEN v.created_at ELSE fs.changed_at END AS created_at
FROM names n
LEFT JOIN saved_views v ON v.name = n.name
LEFT JOIN ld ON ld.name = n.name
LEFT JOIN fs ON fs.name = n.name
LEFT JOIN ls ON ls.name = n.name
WHERE (v.id IS NOT NULL AND ld.name IS NULL) OR ls.name IS NOT NULL
