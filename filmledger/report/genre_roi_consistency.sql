WITH returns AS (
    SELECT
        genre,
        revenue_musd / budget_musd AS roi,
        row_number() OVER (PARTITION BY genre ORDER BY revenue_musd / budget_musd DESC) AS place
    FROM (${rollups/film_genres})
    WHERE budget_musd > 0 AND revenue_musd IS NOT NULL
)
SELECT
    genre,
    count(*) AS films,
    avg(roi) AS mean_roi,
    median(roi) AS median_roi,
    stddev_samp(roi) AS stddev_roi,
    max(roi) AS top_roi,
    avg(roi) FILTER (place > 1) AS mean_roi_without_top
FROM returns
GROUP BY genre
