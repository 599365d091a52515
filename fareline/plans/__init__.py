"""Multi-step jobs that persist their results."""
