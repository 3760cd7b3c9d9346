"""DataFrame operators: relational, nested, ranking and time windows."""
