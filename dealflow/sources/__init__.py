"""File formats and catalog tables."""
