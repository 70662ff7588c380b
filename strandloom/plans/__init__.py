"""End-to-end jobs that validate their input, compose operators and write the results to a given folder."""
