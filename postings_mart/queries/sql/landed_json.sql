-- The enclosing query's `raw_json`, or null if it is not JSON.
CASE WHEN json_valid(raw_json) THEN raw_json END::JSON
