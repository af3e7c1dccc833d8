"""DataFrame -> DataFrame operators: filters, aggregates, joins, windows and sketches."""
