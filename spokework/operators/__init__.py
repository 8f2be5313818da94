"""General-purpose DataFrame operators shared by the jobs."""
