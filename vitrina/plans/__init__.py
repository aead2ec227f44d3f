"""Named jobs over a folder of shop tables: each takes (spark, base folder) and returns a DataFrame."""
