"""A synthetic eight-node graph, small enough to compute every expected result by hand.

Relative to ``ref``, genome ``gA`` has a substitution and a deletion, and ``gB`` has an insertion and is
stored in reverse orientation.
"""

from strandloom import schemas
from strandloom.operators.graph import Graph
from tests.models.dataset import edges_of, parse_walk

NODES = {
    1: "ACGTAC",
    2: "G",
    3: "T",
    4: "CATTGA",
    5: "CCGG",
    6: "TAGCAT",
    7: "GGA",
    8: "CTTGAC",
}
PATHS = {
    "ref#0#chr1": ">1>2>4>5>6>8",
    "gA#0#chr1": ">1>3>4>6>8",
    "gB#0#chr1": "<8<7<6<5<4<2<1",
}
GFF = [
    "##gff-version 3",
    "chr1\tmade\tgene\t3\t10\t.\t+\t.\tID=gene1;Note=a%2Cb",
    "chr1\tmade\tgene\t14\t17\t.\t+\t.\tID=gene2",
    "chr1\tmade\tgene\t20\t27\t.\t-\t.\tID=gene3",
    "chr1\tmade\tgene\t20\t30\t.\t-\t.\tID=long",
    "chr2\tmade\tgene\t1\t2\t.\t-\t.\t.",
    "chr1\tmade\tgene\t9\t8\t.\t-\t.\t.",
    "chr1 made gene",
]
# Each entry is (read count, walk, start on the walk, end on the walk, mapping quality).
READS = [
    (5, ">1>2>4", 3, 10, 60),
    (5, "<4<3<1", 3, 10, 60),
    (8, ">4>6", 2, 10, 60),
    (2, ">6>8", 3, 9, 0),
]


def make_graph(table, nodes=NODES, paths=PATHS):
    walks = {path: parse_walk(text) for path, text in paths.items()}
    edges = {edge for walk in walks.values() for edge in edges_of(walk)}
    steps = [
        (path, step_no, *step)
        for path, walk in walks.items()
        for step_no, step in enumerate(walk)
    ]
    return Graph(
        table(nodes.items(), schemas.NODES),
        table(edges, schemas.EDGES),
        table(steps, schemas.STEPS),
    )


def alignment_rows(sample, reads=READS):
    rows = [
        (walk and list(parse_walk(walk)), start, end, 0, 0, mapq)
        for n_reads, walk, start, end, mapq in reads
        for _ in range(n_reads)
    ]
    return [(sample, read_id, 1, *row) for read_id, row in enumerate(rows)]
