"""End-to-end jobs: each takes a session and the raw-dump folder and returns a DataFrame."""
