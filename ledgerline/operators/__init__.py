"""Operators: routing, changelog folding, joins, windows and scans."""
