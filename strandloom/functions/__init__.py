"""Column expressions for sequences, walks, file names, annotations and genotypes."""
