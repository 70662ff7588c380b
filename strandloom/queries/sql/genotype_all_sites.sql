SELECT * FROM genotypes
