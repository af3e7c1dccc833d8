"""Writers for tab-separated outputs and readers that bring them back in order."""
