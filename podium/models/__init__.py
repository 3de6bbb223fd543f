"""Models of player behaviour, trained and applied with Spark ML."""
