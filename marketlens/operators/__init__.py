"""DataFrame operators: cleaning, profiling, joins, locations, quantiles, reports, rankings."""
