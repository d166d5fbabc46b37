"""Club ratings adjusted for opponent strength."""
