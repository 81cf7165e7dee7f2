"""End-to-end batch jobs that chain operators and models and exchange data via saved outputs."""
