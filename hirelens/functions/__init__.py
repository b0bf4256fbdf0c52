"""Column expressions that parse and normalise job-posting fields."""
