"""Training, validation, persistence and scoring for income and asking price models."""
