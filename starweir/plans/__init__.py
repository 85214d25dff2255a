"""Multi-step jobs: warehouse loads, full report runs and preset runs."""
