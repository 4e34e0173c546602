"""DataFrame -> DataFrame operators: modelling, cleansing, joins and quality checks."""
