"""sources of martlane."""
