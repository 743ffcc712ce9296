"""Paginated listings of disks, snapshots and machine images."""
