"""End-to-end jobs: cohort preparation, screening runs and the modelling command."""
