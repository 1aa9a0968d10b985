"""plans of martlane."""
