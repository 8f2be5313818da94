"""Weather observations and their relationship to ridership."""
