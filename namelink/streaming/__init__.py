"""Structured Streaming jobs: screening arriving agents, windowed lookup
statistics, and linking lookup answers as they arrive."""
