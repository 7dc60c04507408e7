"""Statistical models. Rows stay distributed; only a bounded set of coefficients is collected."""
