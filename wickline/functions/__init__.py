"""Native Spark column expressions, independent of the session time zone and ANSI mode."""
