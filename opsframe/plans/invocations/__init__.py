"""Log and metric analysis for scheduled functions: attempts, dead letters, search and retention."""
