"""Readers and writers for input tables, stored pages, the warehouse and backups."""
