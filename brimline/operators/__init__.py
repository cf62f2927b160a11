"""Domain-agnostic DataFrame operators: checks, joins, quantiles, proximity."""
