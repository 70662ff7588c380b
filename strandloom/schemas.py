"""Explicit schemas for the library's input tables. Schemas are never inferred.

Positions are 0-based and ranges half-open, except where a column holds a GFF3 or VCF field.
"""

GENOME_MANIFEST = "line_no bigint, line string"
GFF_LINES = "line_no bigint, line string"
SEQUENCES = "genome string, contig string, start_pos bigint, seq string"

NODES = "node_id bigint, seq string"
EDGES = "src bigint, src_rev boolean, dst bigint, dst_rev boolean"
STEPS = "path string, step_no bigint, node_id bigint, rev boolean"
LOCATED_STEPS = f"{STEPS}, start_pos bigint, end_pos bigint"
SEGMENT_NAMES = "node_id bigint, segment string"

HAPLOTYPE_TILES = "path string, path_no int, start_pos bigint, seq string, nodes array<bigint>, bounds array<bigint>"
MINIMIZERS = "path string, path_no int, pos bigint, kmer bigint, rev boolean"
POSTINGS = "kmer bigint, repetitive boolean, n_hits bigint, paths array<int>, places array<bigint>"
CONTEXTS = "path_no int, tile bigint, walks map<bigint, array<bigint>>"

FILES = "path string, is_dir boolean, size_bytes bigint, modified_at timestamp"
SAMPLE_SHEET = "line_no bigint, sample_id string, r1 string, r2 string"
READS = "sample_id string, read_id bigint, mate int, read_name string, seq string, qual string"
ALIGNMENTS = (
    "sample_id string, read_id bigint, mate int, walk array<struct<node_id: bigint, rev: boolean>>, "
    "walk_start int, walk_end int, edits int, score int, mapq int"
)
GAF_LINES = "line_no bigint, sample_id string, line string"
TIMED_ALIGNMENTS = f"{ALIGNMENTS}, aligned_at timestamp"

NODE_COVERAGE = "sample_id string, node_id bigint, bases bigint, bases_q20 bigint, mean_depth double"
EDGE_COVERAGE = f"sample_id string, {EDGES}, n_reads bigint"
BASE_COVERAGE = (
    "sample_id string, node_id bigint, start_pos int, end_pos int, depth bigint"
)

VCF_RECORDS = (
    "sample_id string, written_at timestamp, chrom string, pos bigint, ref_allele string, "
    "alt_alleles string, qual double, gt string, dp int, ad array<int>, gq int, confirmed boolean"
)

# Key columns that many operators share.
EDGE_KEY = ("src", "src_rev", "dst", "dst_rev")
READ_KEY = ("sample_id", "read_id", "mate")
SITE_KEY = ("contig", "start_pos")

# Columns that locate a nested site in the bubble tree.
NESTING_COLUMNS = ("site_id", "parent", "depth")
