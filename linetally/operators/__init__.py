"""DataFrame operators: aggregations, joins, Bloom filters, unions and ordering."""
