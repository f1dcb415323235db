"""DataFrame -> DataFrame operators. Each takes its key, order, time and value columns as arguments."""
