"""Jobs that read the stored tables and compose operators into reports."""
