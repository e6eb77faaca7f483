"""DataFrame operators of the report: routing, sourcing, joins, report rows and audits."""
