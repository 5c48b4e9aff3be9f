"""DataFrame -> DataFrame operators: staging, joins, marts, history, checks."""
