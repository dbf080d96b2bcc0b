"""Data sources and storage: landing files, source databases and the warehouse."""
