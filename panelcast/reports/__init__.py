"""DataFrame transformations that produce the dashboard's report tables."""
