"""Readers for landed feeds, delimited drops and workbooks, and staging writers."""
