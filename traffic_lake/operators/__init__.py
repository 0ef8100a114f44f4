"""DataFrame-to-DataFrame operators over log lines, fields and requests."""
