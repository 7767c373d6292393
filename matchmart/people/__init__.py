"""Entity resolution from scoresheet names to player profile ids."""
