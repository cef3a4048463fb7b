"""Activity reports based on events from signed-in users."""
