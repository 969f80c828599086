"""Reports on the search experiment: retention, client state and effects on usage."""
