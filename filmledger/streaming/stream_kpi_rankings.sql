SELECT * FROM (${plans/kpi_rankings})
