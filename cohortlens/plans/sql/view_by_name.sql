-- The newest saved view, fetched by its exact name.
SELECT id, name, config_json, created_at FROM saved_views
WHERE name = (SELECT name FROM saved_views ORDER BY created_at DESC, id DESC LIMIT 1)
