"""Jobs: each reads its inputs, builds one Spark plan and returns a DataFrame."""
