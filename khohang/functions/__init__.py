"""Native column expressions used by the cleansing jobs."""
