"""Hotel reports: rating and review history, search visibility and entity resolution."""
