"""Point-in-time player and game features, based on data available before each game."""
