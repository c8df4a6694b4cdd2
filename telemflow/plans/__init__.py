"""Ready-to-run jobs: each takes a session and the folder of landed tables (or input and
output folders) and returns a DataFrame. ``sql/`` holds DuckDB statements of the results of
many of them, used as independent checks."""
