"""Job execution planning: scratch storage, partitioning and broadcast decisions."""
