"""Output sinks: tables, snapshots, text dumps and external targets. Sinks never delete or overwrite files."""
