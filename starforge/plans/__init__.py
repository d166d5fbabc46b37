"""The two warehouse models and the jobs that load and maintain them."""
