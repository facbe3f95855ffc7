"""Source table definitions and loaders for file-based inputs."""
