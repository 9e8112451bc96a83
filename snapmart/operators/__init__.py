"""DataFrame -> DataFrame operators: staging views, star models, reports, checks."""
