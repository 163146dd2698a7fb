"""Hotel room jobs: identifying supplier room names that are too ambiguous to match to a known room."""
