"""Input readers and the versioned store that jobs write to."""
