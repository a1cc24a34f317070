"""Business questions as Spark SQL files that run against the published tables."""
