"""Maintenance jobs for job titles and the keyword rules that categorise them."""
