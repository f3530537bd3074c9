"""DataFrame transformations parameterized by column name, reusable on any labelled table."""
