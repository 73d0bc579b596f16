"""Data sources and storage: providers, pages, the landing zone and tables."""
