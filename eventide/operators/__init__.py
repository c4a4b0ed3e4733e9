"""DataFrame operators: transforms, aggregates, windows, joins, lateness and timers."""
