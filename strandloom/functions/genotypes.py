"""Column expressions for computing genotype likelihoods from read support and parsing VCF genotypes.

Genotypes are listed in VCF order: 0/0, 0/1, 1/1, 0/2, 1/2, 2/2 and so on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_GENOTYPE = "./."
MAX_GENOTYPE_QUALITY = 99


def phred_likelihoods(depths: str, error_rate: float) -> Column:
    """Compute the diploid PL field from allele depths: Phred-scaled likelihoods relative to the best genotype.

    At a site with n alleles, a read supports an allele with c copies in the genotype with probability
    ``(1 - error_rate) * c / 2 + error_rate / n``. Relative to c = 0, only the genotype's own one or two
    alleles contribute, so the cost per genotype is independent of the number of alleles.
    """

    def read_score(copies: int, n_alleles: str = f"size({depths})") -> str:
        return f"10 * log10(1 + {(1 - error_rate) * copies / 2 / error_rate!r}D * {n_alleles})"

    scores = f"""flatten(transform({depths}, (high, b) -> transform(slice({depths}, 1, b + 1), (low, a) ->
                    if(a = b, high * {read_score(2)}, (low + high) * {read_score(1)}))))"""
    pl = "zip_with(gains, array_repeat(array_max(gains), size(gains)), (gain, best) -> floor(best - gain + 0.5D))"
    # Most sites are biallelic. Unroll that case so it uses codegen, since lambdas are interpreted.
    ref, alt = f"{depths}[0]", f"{depths}[1]"
    biallelic = (
        f"{ref} * {read_score(2, '2')}",
        f"({ref} + {alt}) * {read_score(1, '2')}",
        f"{alt} * {read_score(2, '2')}",
    )
    biallelic_pl = ", ".join(
        f"floor(greatest({', '.join(biallelic)}) - {score} + 0.5D)"
        for score in biallelic
    )
    return F.expr(
        f"if(size({depths}) = 2, array({biallelic_pl}), transform(array({scores}), gains -> {pl})[0])"
    )


def haploid_likelihoods(depths: str, error_rate: float) -> Column:
    """Compute the haploid PL field, which has one genotype per allele."""
    read_score = f"10 * log10(1 + {(1 - error_rate) / error_rate!r}D * size({depths}))"
    return F.expr(
        f"transform({depths}, depth -> floor((array_max({depths}) - depth) * {read_score} + 0.5D))"
    )


def genotype_from_index(index: str) -> Column:
    """Return the genotype at a 0-based index in VCF order, such as ``0/2`` for 3."""
    max_allele = f"int((sqrt(8 * {index} + 1) - 1) / 2)"
    return F.expr(
        f"concat({index} - {max_allele} * ({max_allele} + 1) div 2, '/', {max_allele})"
    )


def genotype_alleles(gt: str = "gt") -> Column:
    """Parse the two allele indices of a phased or unphased genotype. Missing alleles (``.``) become null."""
    first, second = (
        f"try_cast(substring_index(replace({gt}, '|', '/'), '/', {side}) AS int)"
        for side in (1, -1)
    )
    return F.expr(f"array({first}, {second})")


def is_missing(gt: str = "gt") -> Column:
    """Check whether either allele of a genotype is missing."""
    return F.col(gt).contains(".")


def is_variant_call(gt: str = "gt") -> Column:
    """Check whether a genotype is fully called and contains an alternate allele."""
    return ~is_missing(gt) & F.col(gt).rlike("[1-9]")
