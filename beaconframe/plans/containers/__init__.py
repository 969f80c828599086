"""Reports on the container-tabs experiment, which identifies users by an experiment-specific UUID."""
