"""DataFrame operators: quality rules, change capture, silver, gold and metrics."""
