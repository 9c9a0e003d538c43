"""Models that impute catalog values missing from vendor feeds."""
