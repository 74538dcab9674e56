"""Writers for text exports and stored tables. None of them overwrites or removes a path."""
