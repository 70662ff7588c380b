"""Tests for building, transforming, exporting and importing graphs."""

import gzip
import random
import re
from dataclasses import replace

import pytest
from strandloom.execution import materialize
from strandloom.operators import sites
from strandloom.operators.topology import compact_graph
from tests.comparing import assert_same_rows, collect_rows
from tests.models.dataset import Dataset
from tests.small_graph import make_graph

MANIFEST_SCHEMA = "genome string, fasta_path string"


def collect_graph(graph):
    data = Dataset("")
    data.graph_nodes, data.graph_edges = collect_rows(graph.nodes), collect_rows(
        graph.edges
    )
    data.graph_steps = collect_rows(
        graph.steps.select("path", "step_no", "node_id", "rev")
    )
    return data


def read_vcf_rows(path):
    return [
        line.replace("\t", " ")
        for line in path.read_text().splitlines()
        if not line.startswith("##")
    ]


def test_chromosome_length_allele_is_not_used_as_shuffle_key(
    table, capsys, monkeypatch
):
    full_walk = "".join(f">{node}" for node in range(1, 3001))
    paths = {"ref#0#c": full_walk, "a#0#c": full_walk, "b#0#c": ">1>3000"}
    graph = make_graph(table, dict.fromkeys(range(1, 3001), "AC"), paths)
    monkeypatch.setattr(
        sites, "materialize", lambda df: df.explain() or materialize(df)
    )
    catalog = sites.build_allele_catalog(graph, "ref")
    for df in (catalog.edges, catalog.crossings):
        df.explain()
    shuffle_keys = re.findall(r"Exchange \w+\((.*)\)", capsys.readouterr().out)
    assert shuffle_keys and not re.search(
        r"\b(walk|padded|seq)#", " ".join(shuffle_keys)
    )
    assert_same_rows(
        catalog.alleles.selectExpr("allele", "length(seq)", "n_crossings"),
        [(0, 5996, 2), (1, 0, 1)],
    )
    assert_same_rows(
        catalog.edges.groupBy("allele", "n_edges").count(), [(0, 2999, 2999), (1, 1, 1)]
    )


def test_compact_graph_merges_chain_with_reversed_node_and_preserves_outer_edges(table):
    nodes = {5: "AA", 3: "CG", 4: "GGT", 1: "C", 2: "T", 6: "A"}
    compacted = collect_graph(
        compact_graph(
            make_graph(table, nodes, {"a#0#c": ">5<3>4>1>6", "b#0#c": "<6<2<4>3<5"})
        )
    )
    assert compacted.nodes == {3: "ACCCGTT", 1: "C", 2: "T", 6: "A"}
    assert compacted.spelled == {"a#0#c": "AACGGGTCA", "b#0#c": "TAACCCGTT"}
    assert sorted(compacted.graph_edges) == sorted(compacted.crossed_edges)
