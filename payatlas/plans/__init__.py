"""The salary dashboard: selection, cleaning, reports and exports."""
