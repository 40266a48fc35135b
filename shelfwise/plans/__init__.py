"""Layer jobs (bronze, silver, gold, orchestration) and the named queries over feed tables."""
