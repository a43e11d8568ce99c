"""Model specs and scoring backends."""
