"""Impute low-coverage genotypes as a minimum-cost pair of mosaics of the graph's haplotypes (Li and Stephens 2003).

At each site, each of a sample's two chromosomes copies a *donor* haplotype. The resulting genotype costs its PL
value, and each donor switch between adjacent sites adds a fixed penalty. The optimal solution for a contig is a
shortest (Viterbi) path through the donor pairs. It is computed exactly, with blocks of sites processed in parallel.

The effect of the initial state decays along the recurrence, so a block's exit costs barely depend on its entry
costs. Blocks start from uniform costs and are then rerun from the previous block's exit costs until convergence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize, write_with_metrics
from strandloom.functions.walks import path_genome, path_hap
from strandloom.operators import ordered
from strandloom.operators.graph import Graph, haplotypes
from strandloom.operators.grids import index_members
from strandloom.operators.sites import AlleleCatalog
from strandloom.schemas import SITE_KEY

SWITCH_COST = 20

# Target number of cost cells per block (one per site and donor pair), which determines the sites per block.
BLOCK_CELLS = 1 << 22

_INFINITE_COST = 1 << 40
_CONTIG_KEYS = ["sample_id", "contig"]
_BLOCK_KEYS = [*_CONTIG_KEYS, "block"]
_BLOCK_KEY_SCHEMA = "sample_id string, contig string, block bigint"


def build_haplotype_panel(
    catalog: AlleleCatalog, graph: Graph
) -> tuple[DataFrame, DataFrame, int]:
    """Return each site's ``carriers`` (donors with exactly one allele there), the indexed donors and the donor count."""
    donors, n_donors = index_members(haplotypes(graph))
    carriers = (
        catalog.crossings.groupBy(*SITE_KEY, path_genome(), path_hap())
        .agg(F.min("allele").alias("allele"), F.max("allele").alias("highest"))
        .where("allele = highest")
        .join(donors, ["genome", "hap"])
        .groupBy(*SITE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("member_no", "allele"))).alias(
                "carriers"
            )
        )
    )
    return materialize(carriers), donors, n_donors


@dataclass(frozen=True)
class _MosaicSolver:
    """Viterbi solver for a block of sites. Cost matrices have one row and one column per donor."""

    n_donors: int
    switch: int

    def site_costs(self, sites: pa.StructArray) -> np.ndarray:
        carriers = sites.field("carriers")
        likelihoods = sites.field("pl")
        alleles = np.full((len(sites), self.n_donors), -1)
        donors, donor_alleles = (
            field.to_numpy() for field in carriers.flatten().flatten()
        )
        alleles[np.repeat(np.arange(len(sites)), carriers.value_lengths()), donors] = (
            donor_alleles
        )
        low, high = (
            func(alleles[:, :, None], alleles[:, None, :])
            for func in (np.minimum, np.maximum)
        )
        # Sites without reads have no likelihoods, so all their genotypes use index -1, the appended zero cost.
        covered = np.asarray(likelihoods.is_valid())
        offsets = likelihoods.offsets.to_numpy()[:-1, None, None]
        pl_indices = np.where(
            covered[:, None, None],
            offsets - offsets[0] + high * (high + 1) // 2 + low,
            -1,
        )
        return np.where(
            low < 0,
            _INFINITE_COST,
            np.append(likelihoods.flatten().to_numpy(), 0)[pl_indices],
        )

    def sweep(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass. Return the exit costs minus their minimum, and backpointers per site and donor pair."""
        entry = block["entry"][0]
        donors = np.arange(self.n_donors)
        costs = (
            entry.values.to_numpy()
            if entry.is_valid
            else np.zeros(len(donors) ** 2, int)
        ).reshape(len(donors), -1)
        site_costs = self.site_costs(block["sites"].flatten())
        backpointers = np.empty(site_costs.shape, np.int32)
        for i, emission_costs in enumerate(site_costs):
            # The two chromosomes switch independently, so relax one axis at a time.
            best_rows = np.where(
                costs.min(axis=0) + self.switch < costs,
                costs.argmin(axis=0),
                donors[:, None],
            )
            costs = np.minimum(costs, costs.min(axis=0) + self.switch)
            switch_costs = costs.min(axis=1, keepdims=True) + self.switch
            best_cols = np.where(
                switch_costs < costs, costs.argmin(axis=1, keepdims=True), donors
            )
            backpointers[i] = (
                best_rows[donors[:, None], best_cols] * len(donors) + best_cols
            )
            costs = np.minimum(costs, switch_costs) + emission_costs
        # Any pair is at most two switches from the best one, so clipping larger gaps does not change the result.
        return (costs - costs.min()).clip(
            max=2 * self.switch + 1
        ).ravel(), backpointers.reshape(len(backpointers), -1)

    def ends(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's ``exit`` costs and ``sources``, mapping each final donor pair to the pair before the block."""
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            costs, backpointers = self.sweep(block)
            sources = np.arange(len(costs))
            for predecessors in backpointers[::-1]:
                sources = predecessors[sources]
            yield block.select([*_BLOCK_KEYS, "entry"]).append_column(
                "exit", [costs]
            ).append_column("sources", [sources])

    def courses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Trace back from each block's ``last_pair`` and yield the donor ``pair`` at each of its sites."""
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            pairs = [block["last_pair"][0].as_py()]
            for predecessors in self.sweep(block)[1][:0:-1]:
                pairs.append(predecessors[pairs[-1]])
            starts = block["sites"].flatten().field("start_pos")
            keys = block.select(_CONTIG_KEYS).take(np.zeros(len(starts), int))
            yield keys.append_column("start_pos", starts).append_column(
                "pair", pa.array(pairs[::-1], pa.int32())
            )


def _trace_back_blocks(boundaries: pa.Table) -> pa.Table:
    """Trace a contig's minimum-cost path back across block boundaries to find each block's ``last_pair``."""
    boundaries = boundaries.sort_by([("block", "descending")])
    pairs = [int(np.argmin(boundaries["exit"][0].values))]
    for sources in boundaries["sources"][:-1]:
        pairs.append(sources[pairs[-1]].as_py())
    return boundaries.select([*_BLOCK_KEYS, "entry"]).append_column(
        "last_pair", pa.array(pairs, pa.int32())
    )


def _propagate_block_costs(blocks: DataFrame, solver: _MosaicSolver) -> DataFrame:
    """Recompute boundary costs until each block's ``entry`` matches the previous block's ``exit``."""
    schema = f"{_BLOCK_KEY_SCHEMA}, entry array<bigint>, exit array<bigint>, sources array<int>"
    previous_exit = (
        F.lag("exit")
        .over(Window.partitionBy(*_CONTIG_KEYS).orderBy("block"))
        .alias("due")
    )
    boundaries = blocks.withColumn(
        "entry", F.lit(None).cast("array<bigint>")
    ).mapInArrow(solver.ends, schema)
    while True:
        boundaries, n_stale = write_with_metrics(
            boundaries.select("*", previous_exit), "count(if(entry <=> due, NULL, 1))"
        )
        if not n_stale:
            return boundaries.drop("due")
        stale = boundaries.where("NOT entry <=> due").selectExpr(
            *_BLOCK_KEYS, "due AS entry"
        )
        recomputed = blocks.join(stale, _BLOCK_KEYS).mapInArrow(solver.ends, schema)
        boundaries = boundaries.where("entry <=> due").drop("due").union(recomputed)


def impute_genotypes(
    calls: DataFrame,
    catalog: AlleleCatalog,
    graph: Graph,
    switch_cost: int = SWITCH_COST,
) -> DataFrame:
    """Annotate each sample's call at each site with two donors, the resulting phased ``gt`` and its ``site_cost``.

    ``total_cost`` is the minimum cost for the sample's entire contig, including switch penalties.
    """
    panel, donors, n_donors = build_haplotype_panel(catalog, graph)
    solver = _MosaicSolver(n_donors, switch_cost)
    sites_per_block = max(BLOCK_CELLS // max(n_donors, 16) ** 2, 1)
    ranked = ordered.running_totals(panel, ["contig"], "start_pos", {"rank": "1"})
    calls = materialize(
        calls.join(
            ranked.withColumn("block", F.expr(f"rank div {sites_per_block}")),
            list(SITE_KEY),
        )
    )
    site = F.struct("start_pos", F.map_entries("carriers").alias("carriers"), "pl")
    blocks = materialize(
        calls.groupBy(*_BLOCK_KEYS).agg(
            F.sort_array(F.collect_list(site)).alias("sites")
        )
    )
    boundaries = _propagate_block_costs(blocks, solver).groupBy(*_CONTIG_KEYS)
    last_pairs = boundaries.applyInArrow(
        _trace_back_blocks, f"{_BLOCK_KEY_SCHEMA}, entry array<bigint>, last_pair int"
    )
    pairs = blocks.join(last_pairs, _BLOCK_KEYS).mapInArrow(
        solver.courses, "sample_id string, contig string, start_pos bigint, pair int"
    )

    first_donor = f"int(pair div {n_donors})"
    second_donor = f"pair % {n_donors}"
    low, high = (
        f"{func}(carriers[no_1], carriers[no_2])" for func in ("least", "greatest")
    )
    assigned = calls.join(pairs, ["sample_id", *SITE_KEY]).selectExpr(
        "*", f"{first_donor} AS no_1", f"{second_donor} AS no_2"
    )
    scored = materialize(
        ordered.with_neighbours(
            assigned, _CONTIG_KEYS, "rank", ["no_1", "no_2"]
        ).withColumns(
            {
                "gt": F.expr("concat(carriers[no_1], '|', carriers[no_2])"),
                "site_cost": F.expr(
                    f"coalesce(pl[{high} * ({high} + 1) div 2 + {low}], 0)"
                ),
                "n_switches": F.expr(
                    "coalesce(int(no_1 != previous.no_1) + int(no_2 != previous.no_2), 0)"
                ),
            }
        )
    )
    totals = scored.groupBy(*_CONTIG_KEYS).agg(
        F.expr(f"sum(site_cost + {switch_cost} * n_switches) AS total_cost")
    )
    for side in (1, 2):
        donor_names = donors.selectExpr(
            f"member_no AS no_{side}", f"concat(genome, '#', hap) AS donor_{side}"
        )
        scored = scored.join(donor_names, f"no_{side}")
    call_cols = (
        name for name in calls.columns if name not in ("carriers", "rank", "block")
    )
    return scored.join(totals, _CONTIG_KEYS).select(
        *call_cols, "donor_1", "donor_2", "site_cost", "total_cost"
    )
