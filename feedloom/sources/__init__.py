"""Data sources and sinks: directories, topics, archives, databases and keyed tables."""
