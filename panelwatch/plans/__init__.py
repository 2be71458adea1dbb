"""Query plans: each function takes (spark, folder) and returns a DataFrame
built from the panel tables in that folder; jobs also write their tables."""
