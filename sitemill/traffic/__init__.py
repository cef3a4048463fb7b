"""Traffic reports built from edge server requests."""
