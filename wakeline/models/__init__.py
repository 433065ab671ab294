"""Statistical and machine learning models for robot tracks."""
