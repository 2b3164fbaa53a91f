"""DataFrame -> DataFrame operators: bronze, silver, gold, checks, history."""
