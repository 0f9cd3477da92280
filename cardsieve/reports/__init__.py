"""Read-only reports for dashboards, executives and compliance."""
