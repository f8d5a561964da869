"""Jobs: each takes ``(spark, base)`` with ``base`` the folder of input tables, returns a DataFrame."""
