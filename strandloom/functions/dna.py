"""Column expressions for DNA sequences."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.columns import Expression, to_column

# The standard genetic code, in codon order TTT, TTC, TTA, TTG, TCT and so on.
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


def reverse_complement(seq: Expression) -> Column:
    """Return the reverse complement of a sequence. Non-ACGT characters are not complemented."""
    return F.reverse(F.translate(to_column(seq), "ACGTacgt", "TGCAtgca"))


def orient_sequence(seq: Expression, rev: Expression) -> Column:
    """Return the reverse complement where ``rev`` is true, otherwise the original sequence."""
    return F.when(to_column(rev), reverse_complement(seq)).otherwise(to_column(seq))


def decode_kmer(packed_kmer: Expression, k: int) -> Column:
    """Decode a k-mer from an integer packed with two bits per base."""
    return F.translate(
        F.lpad(F.conv(to_column(packed_kmer).cast("string"), 10, 4), k, "0"),
        "0123",
        "ACGT",
    )


def translate_dna(seq: Expression) -> Column:
    """Translate complete codons to protein, using ``*`` for stop codons and ``X`` for codons with non-ACGT bases."""

    def translate_codon(codon: Column) -> Column:
        index = F.conv(F.translate(codon, "TCAG", "0123"), 4, 10).cast("int")
        return F.when(codon.rlike("[^ACGT]"), "X").otherwise(
            F.substr(F.lit(AMINO_ACIDS), index + 1, F.lit(1))
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(to_column(seq), F.lit("(?s)..."), 0), translate_codon
        ),
        "",
    )
