"""Search reports for the partner search box and the browser's built-in engines."""
