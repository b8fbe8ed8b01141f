WITH lines AS (
    SELECT doc_id,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM documents
),
windows AS (
    SELECT doc_id, position, line, lead(line, 1) OVER down AS second, lead(line, 2) OVER down AS third
    FROM lines
    WINDOW down AS (PARTITION BY doc_id ORDER BY position)
),
later AS (
    SELECT doc_id, position
    FROM windows
    WHERE regexp_matches(line || second || third, '[^ \t\r]')
    QUALIFY row_number() OVER (PARTITION BY line, second, third ORDER BY doc_id, position) > 1
),
covered AS (
    SELECT DISTINCT doc_id, position + unnest([0, 1, 2]) AS position, true AS removed FROM later
),
rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (removed IS NULL), '') AS text,
           count(*) AS n_lines,
           count(removed) AS removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
