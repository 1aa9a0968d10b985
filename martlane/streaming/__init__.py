"""streaming of martlane."""
