"""Jobs that compose operators and storage, and the named reports."""
