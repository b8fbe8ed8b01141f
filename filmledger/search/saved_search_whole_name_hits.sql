SELECT search_id, count(id) AS substring_hits, count(*) FILTER (by_whole_names) AS whole_name_hits
FROM saved_searches LEFT JOIN (${search/saved_search_matches}) USING (search_id)
GROUP BY search_id
