"""Relational building blocks: change decoding, state per key, joins and ranks."""
