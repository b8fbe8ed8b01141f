-- Each call once, and whether it brought a readable document.
SELECT DISTINCT
    *,
    coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded,
    http_status IS NULL OR http_status = 429 OR http_status >= 500 AS retryable,
    CASE
        WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN json_type(body) = 'OBJECT'
        ELSE false
    END AS downloaded
FROM fetch_responses
