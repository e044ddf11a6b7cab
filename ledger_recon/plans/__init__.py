"""Jobs: whole runs over a folder of tables, each returning a DataFrame."""
