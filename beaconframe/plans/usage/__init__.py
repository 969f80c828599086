"""Browser usage reports for all clients, regardless of experiment enrollment."""
