"""Datasets of the lakehouse: bronze, silver (stream and batch profiles), gold and reports."""
