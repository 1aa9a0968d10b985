"""jobs of martlane."""
