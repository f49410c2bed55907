"""DataFrame -> DataFrame operators over quotes, moments, windows and scores."""
