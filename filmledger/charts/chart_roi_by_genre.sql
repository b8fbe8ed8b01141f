WITH pieces AS (
    SELECT roi, unnest(string_split(genres, '|')) AS piece
    FROM movie_catalog JOIN (${rankings/profit_and_roi}) USING (id)
    WHERE roi IS NOT NULL
)
SELECT
    regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS genre,
    count(*) AS films,
    avg(roi) AS mean_roi
FROM pieces
WHERE genre <> ''
GROUP BY genre
ORDER BY mean_roi DESC, genre
