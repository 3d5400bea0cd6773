"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Each job takes a stream and a warehouse, and returns a writer for the caller to start with a trigger
of their choice. No job uses a watermark, because offers arriving weeks late must not be dropped.
"""
