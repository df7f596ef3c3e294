"""Salary statistics beyond the dashboard: distributions, growth, pay gaps and approximations."""
