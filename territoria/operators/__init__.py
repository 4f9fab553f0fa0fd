"""DataFrame -> DataFrame operators composed into the indicator tables."""
