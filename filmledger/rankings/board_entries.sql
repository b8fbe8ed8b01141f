-- Every film on every board that it is eligible for. The lowest standing leads.
WITH measures AS (
    SELECT
        id,
        films.title,
        release_date,
        films.revenue_musd AS highest_revenue,
        films.budget_musd AS highest_budget,
        profit_musd AS highest_profit,
        profit_musd AS lowest_profit,
        if(films.budget_musd >= 10, roi, NULL) AS highest_roi,
        if(films.budget_musd >= 10, roi, NULL) AS lowest_roi,
        vote_count::DOUBLE AS most_voted,
        if(vote_count >= 10, vote_average, NULL) AS highest_rated,
        if(vote_count >= 10, vote_average, NULL) AS lowest_rated,
        popularity AS most_popular
    FROM movie_catalog AS films JOIN (${rankings/profit_and_roi}) USING (id)
)
SELECT *, if(kpi LIKE 'lowest%', value, -value) AS standing
FROM measures UNPIVOT (value FOR kpi IN (COLUMNS(* EXCLUDE (id, title, release_date))))
