"""DataFrame-to-DataFrame steps: filters, joins, aggregates, cell resolution, lookups."""
