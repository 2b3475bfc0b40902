"""Writers: stored tables and CSV / JSON Lines exports."""
