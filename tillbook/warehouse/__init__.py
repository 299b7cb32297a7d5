"""Create, load, update and maintain the star schema tables."""
