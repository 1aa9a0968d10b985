"""functions of martlane."""
