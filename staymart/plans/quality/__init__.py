"""Data quality reports: load statistics, crawl coverage and star schema integrity."""
