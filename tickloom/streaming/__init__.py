"""Streaming operators and the runner that starts and stops their queries."""
