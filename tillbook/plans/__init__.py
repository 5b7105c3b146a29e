"""Jobs of (session, folder of landed tables) that compose the operators."""
