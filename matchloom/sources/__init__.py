"""Data sources and sinks: input tables, topics, text files and job output tables."""
