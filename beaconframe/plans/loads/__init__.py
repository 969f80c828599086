"""Jobs that load raw uploads and the partner's export into typed tables."""
