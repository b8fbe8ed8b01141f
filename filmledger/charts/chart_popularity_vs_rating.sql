WITH bubbles AS (
    SELECT
        *,
        if(max(vote_count) OVER () > 0, max(vote_count) OVER (), NULL) AS most_votes,
        min(budget_musd) OVER () AS lowest,
        max(budget_musd) OVER () AS highest
    FROM movie_catalog
    WHERE vote_average IS NOT NULL AND popularity IS NOT NULL
)
SELECT
    id, title, vote_average, popularity,
    vote_count / most_votes * 400 + 40 AS bubble_size,
    (budget_musd - lowest) / if(highest = lowest, 1, highest - lowest) AS budget_shade,
    row_number() OVER (ORDER BY popularity DESC, id) <= 6 AS labelled,
    10000 / most_votes * 400 + 40 AS legend_10k,
    30000 / most_votes * 400 + 40 AS legend_30k
FROM bubbles
