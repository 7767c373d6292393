"""Reports on teams, venues, players and seasons."""
