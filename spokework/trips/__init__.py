"""Trip statistics and station reports."""
