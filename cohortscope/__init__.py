"""Profile, clean, screen and model labelled cardiac exam tables on Apache Spark."""
