"""Models trained on job postings: pay, roles and skill profiles."""
