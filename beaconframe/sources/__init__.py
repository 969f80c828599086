"""Input readers for ping uploads, the session summary, the partner export and the partner key."""
