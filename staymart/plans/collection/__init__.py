"""Data collection: plan searches and parse their stored result pages into raw offers."""
