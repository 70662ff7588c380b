"""Detect blocks that repeat across a host's pages, using exact counts for hosts of any size.

Each task holds one *shard* of a host's pages (the ``share`` column) and builds a suffix array over their
concatenated tags and words. A small host fits in one shard. A large host's counts are summed across shards,
so the result does not depend on how its pages are partitioned:

1. Deduplicate pages so that each distinct page is counted once.
2. Find candidate runs, whose counts can affect the extracted text: runs on pages that declare no article, and
   runs that reach the per-shard quota of the template threshold, as every template run does in some shard.
3. Count the candidates in each shard and send the totals back. If the candidate set would be larger than a
   shard, count all runs instead.

A host's pages with the same tag structure form a *layout*, which may have its own template. Its runs go
through the same steps under layout-specific hashes, with the layout's threshold and quota.

All steps reuse a single shuffle of the pages. Only hashes and counts are exchanged between steps.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from strandloom.llm.arrays import counts_to_offsets, mixed, row_sums
from strandloom.llm.suffix_arrays import RunIndex
from strandloom.llm.words import Words, hash_texts

SHARD_KEY = ["host", "share"]

NO_LAYOUT = 0

# With a lower quota, too many runs would become candidates by chance.
MIN_QUOTA = 8

_KEY_SCHEMA = "host string, share bigint"

Key = tuple[pa.Scalar, ...]


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A block is repeated if a fraction ``min_cover`` of its words fall in shared runs of ``min_run`` tags and words.
    Within an article, the runs must appear on at least ``template_pages`` pages and on a fraction
    ``template_share`` of the distinct pages of either the host or the page's layout.
    If ``trust_markup`` is false, only repetition is used and elements such as ``article`` or ``nav`` are ignored.
    """

    min_run: int = 8
    min_cover: float = 0.8
    template_share: float = 0.9
    template_pages: int = 8
    trust_markup: bool = True

    def threshold(self, n_pages: int) -> float:
        """Return how many of ``n_pages`` pages must contain a run for it to be part of their template."""
        return max(self.template_pages, self.template_share * n_pages)


class HostShard:
    """A shard of a host's pages, each with the ``texts`` and ``tags`` of its blocks and an ``undeclared`` flag.

    Pages with identical texts have the same *content* hash. If their tags and ``layout`` also match, they have
    the same *variant* hash.
    """

    def __init__(self, pages: pa.Table, config: BoilerplateConfig):
        (batch,) = pages.select(["texts", "tags"]).combine_chunks().to_batches()
        texts, tags = (pc.binary_join(blocks, "\n") for blocks in batch.columns)
        content_hashes = hash_texts(texts)
        layouts = pages["layout"].to_numpy()
        variant_hashes = (mixed(content_hashes) + hash_texts(tags)).view(
            np.int64
        ) ^ layouts
        self.variants, first_indices, self._variant_nos = np.unique(
            variant_hashes, return_index=True, return_inverse=True
        )
        self.contents = content_hashes.view(np.int64)[first_indices]
        self.layouts = layouts[first_indices]
        self.sizes = (
            pc.add(pc.binary_length(texts), pc.binary_length(tags))
            .to_numpy()
            .astype(np.int64)[first_indices]
        )
        self.undeclared = np.isin(
            self.variants, variant_hashes[pages["undeclared"].to_numpy()]
        )
        self._distinct = batch.take(first_indices)
        self._rule = config
        self._n_blocks = pc.list_value_length(self._distinct["texts"]).to_numpy()

    @cached_property
    def _tokens(self) -> Words:
        tags = self._distinct["tags"].flatten()
        texts = self._distinct["texts"].flatten()
        interleaved_indices = np.arange(2 * len(texts)).reshape(2, len(texts)).T.ravel()
        return Words.of(pa.concat_arrays([tags, texts]).take(interleaved_indices))

    @cached_property
    def runs(self) -> RunIndex:
        """The suffix array of the variants."""
        return RunIndex(
            self._tokens.hashes(),
            row_sums(self._tokens.counts, 2 * self._n_blocks),
            self._rule.min_run,
        )

    def count(self, counted_variants: np.ndarray) -> np.ndarray:
        """Count how many of the given variants contain each run."""
        return self.runs.count(np.isin(self.variants, counted_variants))

    def layout_counts(
        self, layout: int, counted_variants: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the complete runs in a layout, and how many of its counted variants contain each run."""
        in_layout = self.layouts == layout
        return (self.runs.count(in_layout) > 0) & self.runs.whole, self.runs.count(
            in_layout & np.isin(self.variants, counted_variants)
        )

    def layout_hashes(self, layout: int, run_mask: np.ndarray) -> np.ndarray:
        """Return the layout-specific hashes used as aggregation keys for the selected runs."""
        return self.runs.hashes(run_mask) ^ layout

    def verdicts(self, host_counts: pa.Table | None) -> Iterator[list[list[bool]]]:
        """Yield two lists of block flags per page: repeated on another page, and part of the template.

        ``host_counts`` holds this shard's rows from ``compute_host_counts``, or is None for a single-shard host.
        """
        config, n_tokens = self._rule, self._tokens.counts

        def look_up_totals(hashes: np.ndarray) -> np.ndarray:
            return (
                host_counts["total"]
                .take(pc.index_in(hashes, host_counts["run"]))
                .fill_null(0)
                .to_numpy()
            )

        def meets_coverage(n_pages: np.ndarray, min_pages: float) -> np.ndarray:
            return (
                row_sums((n_pages >= min_pages).astype(np.int64), n_tokens)
                >= config.min_cover * n_tokens
            )[1::2]

        if host_counts is None:
            first_indices = np.unique(self.contents, return_index=True)[1]
            counted_variants = self.variants[first_indices]
            host_pages = len(first_indices)
            counts = self.count(counted_variants)
            layout_sizes = Counter(self.layouts[first_indices].tolist())
            layouts = _select_template_layouts(layout_sizes.items(), host_pages, config)
        else:
            counted_variants = _flatten_list_column(host_counts, "counted")
            host_pages = pc.max(host_counts["host_pages"]).as_py()
            counts = np.maximum(
                self.count(counted_variants), look_up_totals(self.runs.hashes())
            )
            layouts = _layouts_from_summary(host_counts, config)
        n_pages = self.runs.covering(counts)
        is_template = meets_coverage(n_pages, config.threshold(host_pages))
        for layout, layout_pages in layouts.items():
            run_mask, counts = self.layout_counts(layout, counted_variants)
            if host_counts is not None:
                counts[run_mask] = np.maximum(
                    counts[run_mask],
                    look_up_totals(self.layout_hashes(layout, run_mask)),
                )
            in_layout = np.repeat(self.layouts == layout, self._n_blocks)
            is_template |= in_layout & meets_coverage(
                self.runs.covering(counts), config.threshold(layout_pages)
            )

        flags = np.stack([meets_coverage(n_pages, 2) | is_template, is_template])
        offsets = counts_to_offsets(self._n_blocks)
        return (
            flags[:, offsets[i] : offsets[i + 1]].tolist() for i in self._variant_nos
        )


def _flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _select_template_layouts(
    layout_sizes: Iterable[tuple[int, int]], host_pages: int, config: BoilerplateConfig
) -> dict[int, int]:
    """Return the page count of each layout whose template can differ from the host's."""
    return {
        layout: size
        for layout, size in layout_sizes
        if layout != NO_LAYOUT and config.template_pages <= size < host_pages
    }


def _layouts_from_summary(
    summary: pa.Table, config: BoilerplateConfig
) -> dict[int, int]:
    layout_sizes = (
        (row["layout"], row["layout_pages"])
        for row in pc.list_flatten(summary["layouts"]).to_pylist()
    )
    return _select_template_layouts(
        layout_sizes, pc.max(summary["host_pages"]).as_py(), config
    )


def _layout_quotas(summary: pa.Table, config: BoilerplateConfig) -> dict[int, float]:
    n_shards = summary["n_shares"][0].as_py()
    return {
        layout: config.threshold(size) // n_shards
        for layout, size in _layouts_from_summary(summary, config).items()
    }


def _with_shard_key(key: Key, **columns: np.ndarray) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(value, n_rows) for name, value in zip(SHARD_KEY, key)}
        | columns
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Assign fresh column references, which Spark needs to self-join grouped Arrow results."""
    return df.toDF(*df.columns)


def _summarize_shards(shards: GroupedData, config: BoilerplateConfig) -> DataFrame:
    """Return one row per shard with its ``counted`` variants, ``host_pages``, ``quota`` and ``count_all`` flag.

    ``layouts`` lists the shard's layouts with their page counts across all ``n_shares`` shards of the host.
    """

    def list_variants(key: Key, pages: pa.Table) -> pa.Table:
        shard = HostShard(pages, config)
        hash_columns = {
            "content": shard.contents,
            "variant": shard.variants,
            "layout": shard.layouts,
        }
        return _with_shard_key(
            key, **hash_columns, size=shard.sizes, open=shard.undeclared
        )

    schema = f"{_KEY_SCHEMA}, content bigint, variant bigint, layout bigint, size bigint, open boolean"
    variants_df = _realias_columns(shards.applyInArrow(list_variants, schema))
    shard_stats_df = (
        variants_df.withColumn("first", F.struct("variant", "share", "layout"))
        .groupingSets(
            [["host", "content"], [*SHARD_KEY, "layout"]],
            "host",
            "content",
            "share",
            "layout",
        )
        .agg(
            F.min("first").alias("first"),
            F.sum("size").alias("size"),
            F.expr("sum(if(open, size, 0)) AS open_size"),
        )
        .groupBy(
            "host",
            F.col("first.share").alias("share"),
            F.col("first.layout").alias("layout"),
        )
        .agg(
            F.expr(
                "collect_list(first.variant) FILTER (WHERE content IS NOT NULL) AS counted"
            ),
            F.expr("sum(size) FILTER (WHERE content IS NULL) AS size"),
            F.expr("sum(open_size) FILTER (WHERE content IS NULL) AS open_size"),
        )
        .withColumn(
            "layout_pages",
            F.expr("sum(size(counted)) OVER (PARTITION BY host, layout)"),
        )
        .groupBy(SHARD_KEY)
        .agg(
            F.expr("flatten(collect_list(counted)) AS counted"),
            F.expr("collect_list(struct(layout, layout_pages)) AS layouts"),
            F.sum("size").alias("size"),
            F.sum("open_size").alias("open_size"),
        )
    )
    host_pages = F.sum(F.array_size("counted"))
    quota = F.floor(
        F.greatest(F.lit(config.template_pages), config.template_share * host_pages)
        / F.count("*")
    )
    count_all = (quota < MIN_QUOTA) | (F.sum("open_size") > F.avg("size"))
    host_aggs = (
        host_pages.alias("host_pages"),
        quota.alias("quota"),
        count_all.alias("count_all"),
    )
    return shard_stats_df.join(
        shard_stats_df.groupBy("host").agg(*host_aggs, F.count("*").alias("n_shares")),
        "host",
    )


def _find_candidate_runs(
    shards: GroupedData, summaries_df: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return each ``host`` with its candidate runs in ``nominated``, at most about one shard's worth."""

    def select_candidates(key: Key, pages: pa.Table, summary: pa.Table) -> pa.Table:
        if summary["count_all"][0].as_py():
            return _with_shard_key(key, run=np.zeros(0, np.int64))
        shard = HostShard(pages, config)
        counted_variants = _flatten_list_column(summary, "counted")
        is_frequent = shard.count(counted_variants) >= summary["quota"][0].as_py()
        is_candidate = is_frequent | (shard.runs.count(shard.undeclared) > 0)
        candidates = [shard.runs.hashes(is_candidate & shard.runs.whole)]
        for layout, quota in _layout_quotas(summary, config).items():
            if quota >= MIN_QUOTA:
                run_mask, counts = shard.layout_counts(layout, counted_variants)
                candidates.append(
                    shard.layout_hashes(layout, run_mask & (counts >= quota))
                )
        return _with_shard_key(key, run=np.concatenate(candidates))

    candidates_df = shards.cogroup(summaries_df.groupBy(SHARD_KEY)).applyInArrow(
        select_candidates, f"{_KEY_SCHEMA}, run bigint"
    )
    return candidates_df.groupBy("host").agg(F.collect_set("run").alias("nominated"))


def compute_host_counts(shards: GroupedData, config: BoilerplateConfig) -> DataFrame:
    """Compute the host-level counts each shard needs, given pages partitioned and grouped by ``SHARD_KEY``.

    Each shard gets one summary row with its ``counted`` variants, ``layouts`` and ``host_pages``. Each remaining
    row holds a ``run`` that other shards also count, with the ``total`` number of distinct pages containing it.
    """

    def count_runs(key: Key, pages: pa.Table, summary: pa.Table) -> pa.Table:
        shard = HostShard(pages, config)
        counted_variants = _flatten_list_column(summary, "counted")
        count_all = summary["count_all"][0].as_py()

        def build_count_table(
            hashes: np.ndarray, counts: np.ndarray, include_all: bool
        ) -> pa.Table:
            runs = _with_shard_key(key, run=hashes, n_pages=counts)
            return (
                runs
                if include_all
                else runs.filter(
                    pc.is_in(
                        runs["run"],
                        pa.array(_flatten_list_column(summary, "nominated")),
                    )
                )
            )

        is_complete = shard.runs.whole
        tables = [
            build_count_table(
                shard.runs.hashes(is_complete),
                shard.count(counted_variants)[is_complete],
                count_all,
            )
        ]
        for layout, quota in _layout_quotas(summary, config).items():
            run_mask, counts = shard.layout_counts(layout, counted_variants)
            tables.append(
                build_count_table(
                    shard.layout_hashes(layout, run_mask),
                    counts[run_mask],
                    count_all or quota < MIN_QUOTA,
                )
            )
        return pa.concat_tables(tables)

    summaries_df = _summarize_shards(shards, config)
    shard_candidates_df = summaries_df.join(
        _find_candidate_runs(shards, summaries_df, config), "host", "left"
    )
    shard_counts_df = _realias_columns(
        shards.cogroup(shard_candidates_df.groupBy(SHARD_KEY))
        .applyInArrow(count_runs, f"{_KEY_SCHEMA}, run bigint, n_pages bigint")
        .repartition("host", "run")
    )
    totals_df = (
        shard_counts_df.groupBy("host", "run")
        .agg(
            F.sum("n_pages").alias("total"),
            (F.min("share") < F.max("share")).alias("shared"),
        )
        .where("shared")
    )
    updated_counts_df = (
        shard_counts_df.join(totals_df, ["host", "run"])
        .where("NOT total <=> n_pages")
        .select(*SHARD_KEY, "run", "total")
    )
    return summaries_df.unionByName(updated_counts_df, allowMissingColumns=True)
