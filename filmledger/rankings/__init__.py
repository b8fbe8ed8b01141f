"""Top-N and bottom-N leaderboards, and the numbered listing of all films."""
