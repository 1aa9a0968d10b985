"""operators of martlane."""
