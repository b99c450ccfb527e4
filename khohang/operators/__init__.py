"""Reusable relational building blocks of the warehouse jobs."""
