"""Composite jobs: several operators run together over shared inputs."""
