"""Request-based monitoring for web services: metric points, dashboards and built-in alarms."""
