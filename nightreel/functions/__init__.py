"""Column expressions that standardise single values: text, numbers, dates, scores and genres."""
