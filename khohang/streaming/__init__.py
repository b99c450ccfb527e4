"""Restartable file-stream loads of the facts."""
