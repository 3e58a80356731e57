-- Each response once, with its body as doc if that is a JSON object.
SELECT *,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS doc
FROM (SELECT DISTINCT * FROM api_responses)
