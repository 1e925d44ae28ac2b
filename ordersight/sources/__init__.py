"""Reading, loading, describing and backing up the order database's tables."""
