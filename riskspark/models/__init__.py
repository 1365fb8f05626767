"""Risk model training, tuning, selection and scoring."""
