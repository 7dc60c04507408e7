"""Domain-agnostic DataFrame operators. All of them tolerate heavily skewed keys."""
