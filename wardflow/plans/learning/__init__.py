"""Statistical models of provider activity."""
