"""Table history and time travel: change feeds, replicas, clones and statement rollback."""
