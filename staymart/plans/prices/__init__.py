"""Price reports: levels, current offers, histories, trends and availability."""
