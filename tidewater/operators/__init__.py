"""Relational steps over DataFrames: word counts, numbers, records, joins, nested data, rankings."""
