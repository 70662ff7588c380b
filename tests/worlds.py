"""Generate small synthetic input tables that cover as many edge cases as possible.

All sequences, file names and malformed lines are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandloom.sources.tables import TABLE_SCHEMAS
from tests.models.dataset import (
    canonical_edge,
    edges_of,
    reverse_walk,
    revcomp,
    format_walk,
)

START_TIME = datetime(2030, 3, 1, 22, 30, tzinfo=UTC)


def make_arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir, tables):
    """Write every table in ``TABLE_SCHEMAS`` as Parquet, leaving those missing from ``tables`` empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


class DatasetGenerator:
    """Generate test data, with one method per table. Output is deterministic for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self._ids = iter(self.random.sample(range(1, 2000), 1500))
        self.nodes, self.paths = {}, {}
        self._draw_paths()

    def tables(self):
        tables = {name: list(getattr(self, name)()) for name in TABLE_SCHEMAS}
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def dna(self, length):
        return "".join(self.random.choices("ACGT", k=length))

    def _chance(self, probability):
        return self.random.random() < probability

    def _or_null(self, value):
        return None if self._chance(0.08) else value

    def _step(self, seq):
        """Add a node for ``seq``, sometimes stored as its reverse complement, and return the oriented step."""
        node_id = next(self._ids)
        is_reverse = self._chance(0.25)
        self.nodes[node_id] = revcomp(seq) if is_reverse else seq
        return node_id, is_reverse

    def _walk(self, n_steps):
        return tuple(
            self._step(self.dna(self.random.choice([1, 1, 1, 2, 5, 40, 60, 90, 140])))
            for _ in range(n_steps)
        )

    def _spell(self, walk):
        return "".join(
            revcomp(self.nodes[node_id]) if is_reverse else self.nodes[node_id]
            for node_id, is_reverse in walk
        )

    def _mutated(self, seq, n_edits):
        for _ in range(n_edits):
            pos = self.random.randrange(len(seq))
            n_deleted, n_inserted = self.random.choice(
                [(1, 1), (1, 1), (1, 1), (0, 1), (1, 0), (0, 4), (6, 0)]
            )
            seq = seq[:pos] + self.dna(n_inserted) + seq[pos + n_deleted :]
        return seq

    def _draw_paths(self):
        loop_step = self._step(self.dna(35))
        repeat_step = self._step("GAT")
        palindrome_step = self._step(self.dna(70))
        special_steps = (
            self._step(self.dna(1300)),
            self._step("ACNNNNGT"),
            self._step("AC" * 600),
            self._step("AAG" * 40),
        )
        reference = {
            "chr1": self._walk(25)
            + (loop_step,)
            + self._walk(2)
            + (loop_step,)
            + self._walk(12)
            + special_steps[:2]
            + self._walk(8),
            "chr10": self._walk(12)
            + (repeat_step,)
            + self._walk(6)
            + special_steps[2:]
            + (palindrome_step,)
            + reverse_walk([palindrome_step])
            + self._walk(9),
            "chrM": self._walk(1),
        }
        self.paths = {f"ref#0#{contig}": walk for contig, walk in reference.items()}
        alt_alleles = {
            step: self._alternatives(step)
            for walk in reference.values()
            for step in walk[1:-1]
            if self._chance(0.3)
        }
        alt_alleles[repeat_step] = [
            (repeat_step,) * 60,
            (repeat_step,),
            (repeat_step, *reverse_walk([repeat_step]), repeat_step),
        ]
        for haplotype in ("aldra#0", "dorsk#1", "dorsk#2", "Ref#0", "g10#0", "öl-2#0"):
            for contig in ("chr1", "chr10"):
                walk = tuple(
                    allele_step
                    for step in reference[contig]
                    for allele_step in self.random.choice(
                        [(step,), *alt_alleles.get(step, [])]
                    )
                )
                walk = self._rearranged(
                    walk, reference["chr10" if contig == "chr1" else "chr1"]
                )
                split_index = (
                    self.random.randrange(1, len(walk))
                    if self._chance(0.4)
                    else len(walk)
                )
                for name, segment in (
                    (contig, walk[:split_index]),
                    (f"{contig}b", walk[split_index:]),
                ):
                    if segment:
                        self.paths[f"{haplotype}#{name}"] = (
                            reverse_walk(segment) if self._chance(0.3) else segment
                        )
        self.paths["g10#0#unplaced"] = self._walk(7)
        self.paths["dorsk#1#again"] = reverse_walk(reference["chr1"][3:12])
        self.paths["aldra#0#split"] = (
            reference["chr1"][2:5]
            + (self._step("N" * 10_001),)
            + reference["chr1"][5:8]
        )

    def _alternatives(self, step):
        left_flank, right_flank, (alt1, alt2) = (
            self._walk(2),
            self._walk(1),
            self._walk(2),
        )
        same_seq_allele = (self._step(self._spell([step])),)
        insertions = [
            (step, *left_flank, alt1, *right_flank),
            (step, *left_flank, alt2, *right_flank),
            (step, *left_flank, *right_flank),
        ]
        return self.random.choice(
            [
                [(alt1,)],
                [(alt1,)],
                [(alt1,), (alt2,), ()],
                [()],
                [same_seq_allele],
                insertions,
            ]
        )

    def _rearranged(self, walk, donor_walk):
        start = self.random.randrange(1, len(walk) - 9)
        end = start + self.random.randint(1, 8)
        segment = walk[start:end]
        return (
            walk[:start]
            + self.random.choice(
                [
                    reverse_walk(segment),
                    segment * 2,
                    (),
                    segment + donor_walk[2:5],
                    segment,
                ]
            )
            + walk[end:]
        )

    def graph_nodes(self):
        self._off_paths = [self._walk(n_steps) for n_steps in (40, 9, 2, 1)]
        return self.nodes.items()

    def graph_edges(self):
        tip, cycle, small_cycle, _ = self._off_paths
        path_edges = sorted(
            {edge for walk in self.paths.values() for edge in edges_of(walk)}
        )
        edges = [edge for edge in path_edges if self._chance(0.95)]
        for walk in (
            self.paths["ref#0#chr1"][20:21] + tip,
            cycle + cycle[:1],
            small_cycle + small_cycle[:1],
        ):
            edges += edges_of(walk)
        a, b, c = (node_id for node_id, _ in self.paths["ref#0#chr1"][5:8])
        edges += [
            (a, False, a, False),
            (b, False, b, True),
            (c, True, c, False),
            (a, False, 9999, False),
            (9998, True, 9998, True),
        ]
        edges += self.random.sample(edges, 10)
        return [
            edge if self._chance(0.5) else (edge[2], not edge[3], edge[0], not edge[1])
            for edge in edges
        ]

    def graph_steps(self):
        return [
            (path_name, step_index, *step)
            for path_name, walk in self.paths.items()
            for step_index, step in enumerate(walk)
        ]

    def genome_manifest(self):
        lines = [
            "# next build",
            "ref\t/a/ref.fa.gz",
            " new-1  /a b/new.fa\t",
            "",
            "nameless",
            "#left /x.fa",
            "new-1 /late.fa.gz",
        ]
        return enumerate(
            [
                *lines,
                "aldra /a/aldra.fa",
                "Ünï /u.fa.gz",
                "absent /absent.fa",
                "tiny /tiny.fa",
            ],
            3,
        )

    def assembly_chunks(self):
        chr1_seq, chr10_seq = (
            self._spell(self.paths[f"ref#0#{contig}"]) for contig in ("chr1", "chr10")
        )
        mutated_seq = self._mutated(chr1_seq, 25)
        insertion = self.dna(2300)
        contigs = {
            ("ref", "chr1"): chr1_seq,
            ("ref", "chr10"): self._mutated(chr10_seq, 1),
            ("aldra", "chr1"): self._spell(self.paths["aldra#0#chr1"]),
            ("new-1", "a"): mutated_seq[:900]
            + insertion
            + mutated_seq[900:1500]
            + revcomp(mutated_seq[1500:1900])
            + mutated_seq[1880:],
            ("new-1", "b"): revcomp(chr10_seq[:300] + "NNRYNN" + chr10_seq[280:]),
            ("new-1", "foreign"): self.dna(1100),
            ("Ünï", "a"): revcomp(
                mutated_seq[200:900] + insertion + mutated_seq[900:1400]
            )
            + chr10_seq[:500]
            + "AT" * 700,
            ("tiny", "a"): "ACGTN",
            ("left", "a"): "N" * 40,
        }
        for contig_key, seq in contigs.items():
            boundaries = sorted(
                {
                    0,
                    len(seq),
                    *(self.random.randrange(len(seq)) for _ in range(6)),
                    1,
                    2,
                }
            )
            yield from (
                (
                    *contig_key,
                    start,
                    seq[start:end].lower() if self._chance(0.3) else seq[start:end],
                )
                for start, end in pairwise(boundaries)
            )

    def gff_lines(self):
        lines = [
            "##gff-version 3",
            "##sequence-region chr1 1 9",
            "##sequence-region chr10 1 9",
            "##sequence-region chrM 1 9",
            "",
            " ",
            ">chr1",
            "chr1",
            "chr1\t",
        ]

        def add_feature(contig, feature_type, start, end, attributes):
            score = self.random.choice(
                [".", "1e-3", "+.5", "7.", "-2E+2", "NaN", "1d", " 1", ""]
            )
            strand = self.random.choice(["+", "-", "-", ".", "?", "+-"])
            phase = self.random.choice([".", "0", "2", "3", "01"])
            lines.append(
                "\t".join(
                    [
                        contig,
                        "made up",
                        feature_type,
                        str(start),
                        str(end),
                        score,
                        strand,
                        phase,
                        attributes,
                    ]
                )
            )

        extra_attributes = [
            "",
            ";Note=a+b%20c%2",
            ";Note=%E2%82%AC%FF%2541%ed%A0%80%E2%82é%F0%9F%98%80%C0%80;Note=later",
            ";note=x;Note=",
            ";=1;flag;Note=é=1;",
            "; ID=no",
        ]
        for i in range(70):
            contig = self.random.choice(["chr1", "chr1", "chr10"])
            start = self.random.randint(
                1, len(self._spell(self.paths[f"ref#0#{contig}"]))
            )
            parent_ids = ",".join(
                f"f{self.random.randrange(75)}"
                for _ in range(self.random.choice([0, 0, 1, 1, 2]))
            )
            id_attribute = self.random.choice(
                [f"ID=f{i}"] * 6 + ["ID=f1", "Name=x", "ID="]
            )
            feature_type = self.random.choice(["gene", "gene", "CDS", "exon", "Gene"])
            add_feature(
                contig,
                feature_type,
                start,
                start + self.random.choice([0, 3, 50, 200, 900]),
                f"{id_attribute};Parent={parent_ids}{self.random.choice(extra_attributes)}",
            )
        add_feature(
            "chr1", "gene", 1, len(self._spell(self.paths["ref#0#chr1"])), "ID=whole"
        )
        add_feature("chr10", "gene", "007", 10**18 - 1, ".")
        add_feature("chrX", "gene", 1, 500, "ID=self;Parent=self,")
        for start, end in ((0, 5), (9, 5), ("1.0", 5), (1, 10**18), ("٣", 9)):
            add_feature("chr1", "gene", start, end, "ID=broken")
        for i in range(25):
            add_feature(
                "chr1",
                "part",
                5,
                9,
                f"ID=deep{i};Parent={f'deep{i - 1}' if i else 'whole'}",
            )
            add_feature(
                "chrX", "part", 5, 9, f"ID=ring{i % 6};Parent=ring{(i + 1) % 6}"
            )
        lines += self.random.sample(lines, 8) + ["#" + lines[-1], lines[-1] + "\textra"]
        return zip(range(2, 10**6, 3), lines)

    def fastq_files(self):
        stems = [
            "A",
            "B",
            "",
            ".h",
            "x y",
            "A_2_clean",
            "ü,1",
            "m_1_clean.fq.gz",
            "m_2_clean.fq.gz",
        ]
        suffixes = ["_1_clean.fq.gz", "_2_clean.fq.gz"] * 3 + [
            ".fq",
            ".fastq",
            ".clean.fq",
            ".clean.fq.gz",
            ".fastq.fq.gz",
            ".fq.fastq.gz",
            ".FQ",
            ".txt",
        ]
        paths = {
            "/".join(
                [
                    "",
                    self.random.choice(["a", "a-b", "a/b", "b"]),
                    self.random.choice(stems) + self.random.choice(suffixes),
                ]
            )
            for _ in range(150)
        }
        for path in sorted(paths | {"/r/1.fq", "/r/2.fq.gz"}):
            yield (
                path,
                self._chance(0.08),
                self.random.choice([None, 0, 5, 5, 5]),
                START_TIME + timedelta(minutes=self.random.randrange(9000)),
            )

    def sample_sheet(self):
        paired_end = ("/r/1.fq", " /r/2.fq.gz")
        single_end = ("/r/2.fq.gz", " \t")
        rows = [
            ("001", *single_end),
            ("001", *paired_end),
            ("  1", *single_end),
            ("1 ", *single_end),
            ('a/b,"c"', *paired_end),
            ("broken", *paired_end),
            ("lone", *paired_end),
        ]
        rows += [
            ("foreign", "/r/none.fq", None),
            ("\tno reads", *paired_end),
            (" ", *paired_end),
            (None, None, None),
            ("001", "", "/r/1.fq"),
        ]
        return [(2 * i, *row) for i, row in enumerate(rows, 4)]

    def fastq_reads(self):
        source_seqs = [
            seq
            for walk in self.paths.values()
            if 1000 < len(seq := self._spell(walk)) < 10_000
        ]
        for sample_id, n_fragments in (
            ("001", 90),
            ("1", 30),
            ("1 ", 3),
            ('a/b,"c"', 30),
            ("broken", 6),
            ("lone", 30),
            ("foreign", 3),
            ("unlisted", 3),
        ):
            for read_id in range(5, 5 + 3 * n_fragments, 3):
                source_seq = (
                    self.dna(2000)
                    if sample_id == "foreign"
                    else self.random.choice(source_seqs)
                )
                start = self.random.choice(
                    [
                        0,
                        0,
                        len(source_seq) - 160,
                        *(
                            self.random.randrange(len(source_seq) - 160)
                            for _ in range(20)
                        ),
                    ]
                )
                fragment = source_seq[
                    start : start + self.random.choice([150, 300, 300, 1000, 1001])
                ]
                fragment = revcomp(fragment) if self._chance(0.5) else fragment
                for mate, strand in ((1, fragment), (2, revcomp(fragment))):
                    seq = self._mutated(
                        strand[
                            : self.random.choice(
                                [30, 100, 100, 120, 120, 150, 150, 251, 252, 900]
                            )
                        ],
                        self.random.choice([0, 0, 0, 1, 1, 4]),
                    )
                    seq, qual = (
                        seq.lower() if self._chance(0.1) else seq,
                        "".join(self.random.choices("@+!5?I", k=len(seq))),
                    )
                    if sample_id == "broken":
                        seq, qual = self.random.choice(
                            [
                                (seq, qual),
                                (None, qual),
                                (seq, None),
                                ("", ""),
                                (seq, qual[1:]),
                                ("n" + seq[1:], qual),
                            ]
                        )
                    if sample_id != "lone" or self._chance(0.6):
                        yield sample_id, read_id, mate, f"made up {read_id}/{mate}", seq, qual

    def alignments(self):
        for read_id in range(160):
            sample_id = self.random.choice(["A1", "A1", "A10", "A2", "007", "Å 4"])
            path = self.random.choice(list(self.paths.values()))
            start_step = self.random.randrange(len(path))
            for mate in self.random.choice([(1, 2), (1, 2), (1, 2), (1,), (2,)]):
                start_step = min(
                    start_step + self.random.choice([0, 0, 1, 3]), len(path) - 1
                )
                walk = (
                    path[start_step : start_step + self.random.randint(1, 7)]
                    if self._chance(0.95)
                    else self.random.choice(self._off_paths)[:3]
                )
                walk, length = reverse_walk(walk) if self._chance(0.5) else walk, len(
                    self._spell(walk)
                )
                start, end = sorted(self.random.sample(range(length + 1), 2))
                malformed_walks = [
                    None,
                    (),
                    (*walk, (9999, False)),
                    (*walk, (None, True)),
                    ((walk[0][0], None),),
                    (None,),
                    walk * 2,
                ]
                walk = (
                    self.random.choice(malformed_walks) if self._chance(0.15) else walk
                )
                start, end = (
                    self.random.choice(
                        [
                            (-1, end),
                            (end, end),
                            (start, length + 1),
                            (None, end),
                            (start, None),
                        ]
                    )
                    if self._chance(0.1)
                    else (start, end)
                )
                metrics = (
                    self._or_null(self.random.choice(values))
                    for values in ([0, 1, 5], [90, 2**31 - 1], [0, 19, 20, 29, 30, 60])
                )
                row = (
                    sample_id,
                    read_id,
                    mate,
                    walk and list(walk),
                    start,
                    end,
                    *metrics,
                    START_TIME + timedelta(minutes=self.random.randrange(200)),
                )
                yield from [row] * self.random.choice([1, 1, 1, 1, 3])
        yield "0 mapped", 1, 1, None, None, None, None, None, None, START_TIME

    def stored_coverage(self):
        for sample_id in ("A2", "0 mapped", "042", "42", ""):
            edges = {
                edge
                for walk in self.random.sample(list(self.paths.values()), 9)
                for edge in edges_of(walk)
            }
            edges.add(canonical_edge(1, True, 9999, False))
            yield from (
                (sample_id, *edge, self.random.choice([1, 2, 5, 5, 9, 400]))
                for edge in sorted(edges)
                if self._chance(0.93)
            )

    def vcf_records(self):
        loci = [("chr1", pos) for pos in self.random.sample(range(1, 3000), 40)] + [
            ("chr10", 5),
            ("chr10", 10_005),
            ("chr10", 10_006),
            ("chr10", 10**15),
            ("chrX", 1),
            ("chr1", 0),
        ]
        variant_specs = {
            locus: (
                self.random.choice(["A", "C", "GTA", "N"]),
                self.random.choice([1, 1, 1, 3]),
                self.random.randrange(3),
            )
            for locus in loci
        }
        for sample_index, sample_id in enumerate(
            ["s1", "S1", "007", "7", "ü 2", "t", "u"]
        ):
            for day in self.random.sample(range(6), self.random.choice([1, 1, 3])):
                for locus, (ref, n_alts, sample_group) in variant_specs.items():
                    if self._chance(0.95 if sample_index % 3 == sample_group else 0.08):
                        ref = ref + "C" if self._chance(0.03) else ref
                        alts = self.random.sample(
                            ["T", "G", "GTACC"][:n_alts], self.random.randint(1, n_alts)
                        )
                        gt_alleles = [
                            self.random.choice(
                                [".", "0", "0", "0", *[str(len(alts))] * 8, "1"]
                            )
                            for _ in range(2)
                        ]
                        allele_depths = [
                            self._or_null(self.random.randrange(20))
                            for _ in range(len(alts) + 1)
                        ]
                        qual, dp, ad, gq = map(
                            self._or_null,
                            (
                                self.random.uniform(0, 200),
                                self.random.randrange(40),
                                allele_depths,
                                self.random.randrange(100),
                            ),
                        )
                        call = (
                            *locus,
                            ref,
                            ",".join(alts),
                            qual,
                            self.random.choice("//|").join(gt_alleles),
                            dp,
                            ad,
                            gq,
                        )
                        yield from [
                            (
                                sample_id,
                                START_TIME + timedelta(days=day),
                                *call,
                                self.random.choice([True, False, None]),
                            )
                        ] * self.random.choice([1, 1, 2])
            # Add substitutions and indels whose REF matches the reference, spaced closely enough to overlap.
            ref_seq = self._spell(self.paths["ref#0#chr1"])
            for pos in sorted(
                {*self.random.sample(range(1, len(ref_seq) - 30), 150)}
                - {pos for _, pos in loci}
            ):
                ref = ref_seq[pos - 1 :][: self.random.choice([1, 1, 1, 2, 5, 25])]
                alt = self.dna(self.random.choice([len(ref)] * 4 + [1, 4]))
                if alt != ref and sample_index % 3 == 0:
                    gt = self.random.choice(["0/1", "1|1", "./1", "1/0"])
                    yield sample_id, START_TIME + timedelta(
                        days=day
                    ), "chr1", pos, ref, alt, 50.0, gt, 9, [4, 5], 30, None

    def _differences(self, target_length):
        """Generate a cs tag for ``target_length`` bases, sometimes with an extra or invalid trailing operation."""
        operations = []
        while target_length:
            match_length = min(self.random.choice([0, 1, 1, 30]), target_length - 1)
            edit = self.random.choice(
                [":1", "*ac", "*aC", "*an", "-a", "+gt:1", "+n:1"]
            )
            operations.append(f":{match_length}{edit}")
            target_length -= match_length + 1
        return "".join(operations) + self.random.choice(["", "", "", "+A", ":1", "x"])

    def gaf_lines(self):
        line_numbers, path_names = iter(range(10**6)), [
            "ref#0#chr1",
            *self.random.sample(sorted(self.paths), 2),
        ]
        for i in range(500):
            path_name = self.random.choice(path_names)
            walk = self.paths[path_name][: self.random.randint(1, 5)]
            walk = reverse_walk(walk) if self._chance(0.4) else walk
            walk_length = len(self._spell(walk))
            target, target_length = (
                (path_name, len(self._spell(self.paths[path_name])))
                if i % 4 == 0
                else (format_walk(walk), walk_length)
            )
            start = self.random.choice([0, 0, 0, self.random.randrange(walk_length)])
            end = self.random.choice(
                [walk_length, self.random.randint(start + 1, walk_length)]
            )
            read_name = f"{self.random.choice(['r', 'R', 'r '])}{i // 9}{self.random.choice(['', '/1', '/2', '/2/1'])}"
            mapq = self.random.choice([0, 30, 99, 255])
            fields = [
                read_name,
                9,
                0,
                9,
                self.random.choice("+-"),
                target,
                target_length,
                start,
                end,
                9,
                9,
                mapq,
            ]
            if self._chance(0.25):
                invalid_fields = [
                    (0, ""),
                    (4, "."),
                    (5, "*"),
                    (5, ">99999"),
                    (5, "x"),
                    (6, target_length + 1),
                    (7, end),
                    (11, "-1"),
                ]
                field_index, fields[field_index] = self.random.choice(invalid_fields)
            tags = [
                "NM:i:2",
                "NM:i:x",
                f"AS:i:{i % 5 - 2}",
                "AS:i:1234567890",
                "tp:A:S",
                "tp:A:P",
                "fp:Z:m",
            ]
            tags = [
                *self.random.sample(tags, self.random.randrange(4)),
                f"cs:Z:{self._differences(end - start)}",
            ]
            yield next(line_numbers), self.random.choice(
                ["G1", "G1", "g 2"]
            ), "\t".join(map(str, fields + tags))
        for line in ("", " ", "@HD\tVN:1.0", "short\t1"):
            yield next(line_numbers), "nothing", line
