"""The queries, one module per data family, each taking a session and a folder
of tables; the *_sql modules hold DuckDB statements used to check them."""
