"""Jobs: each takes (spark, tables_folder) and returns a DataFrame; sql/ states results in SQL."""
