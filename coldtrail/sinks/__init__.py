"""Writers for archives, summaries, catalog tables and the device-state store."""
