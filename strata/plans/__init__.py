"""Layer jobs (bronze, silver, gold, end to end) and the table catalog."""
