"""The star schema: staging, the hotel and date dimensions, the price facts and their refresh."""
