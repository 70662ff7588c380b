SELECT * FROM found_samples
