"""Column expressions built from Spark built-ins: text, numbers, times, CSV, keys and geometry."""
