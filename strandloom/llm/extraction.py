"""Extract the main text of web pages by removing boilerplate that repeats across a host's pages.

Pages are parsed into blocks map-side, so markup is never shuffled. The blocks of a host's pages are then
concatenated into one stream of tags and words, and a suffix array finds the blocks covered by long runs that
distinct pages share. Those blocks are dropped and unique ones are kept. A declared article is overridden if
far more unique text lies outside it. Because articles quote and copy each other, a block within an article is
dropped only if it appears on nearly all pages of the host or of the same layout. If its name hints at
boilerplate, two pages are enough. Finally, markup is used to remove what repetition cannot detect: comments,
rotating ads, and the boilerplate of a single-page host.

Large hosts are split into shards of bounded size whose counts are summed, so the output matches that of a
single suffix array over the whole host.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.execution import write_with_metrics, ensure_parallelism, get_parallelism
from strandloom.functions.buffers import build_list_array
from strandloom.llm.arrays import iter_chunk_slices
from strandloom.llm.boilerplate import (
    NO_LAYOUT,
    SHARD_KEY,
    BoilerplateConfig,
    HostShard,
    compute_host_counts,
)
from strandloom.llm.html_blocks import ARTICLE, MAIN, UNMARKED, parse_pages
from strandloom.llm.words import hash_texts

SHARE_PAGES = 256
SHARD_BYTES = 16 << 20
SHARDS_PER_TASK = 8

# Content declared by the markup is treated as a teaser if the unique text outside it is over this many times longer.
TEASER_RATIO = 3

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_BLOCK_TYPES = {
    "texts": pa.string(),
    "tags": pa.string(),
    "zones": pa.int8(),
    "families": pa.int32(),
    "links": pa.bool_(),
    "hinted": pa.bool_(),
}
_PARSED_SCHEMA = (
    "page_id bigint, url string, host string, share bigint, texts array<string>, tags array<string>,"
    " zones array<tinyint>, families array<int>, links array<boolean>, hinted array<boolean>, layout bigint"
)
_TEXTS_SCHEMA = "page_id bigint, url string, text string"


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host name, or an empty string if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))


def _parse_html_column(pages: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Parse ``html`` into block columns and a ``layout`` hash.

    Pages are flagged as ``undeclared`` if any repeated run could affect their extracted text.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["html"])
        ):
            page_blocks, tag_structures = zip(*parse_pages(chunk["html"].to_pylist()))
            if not config.trust_markup:
                page_blocks = [
                    [block._replace(zone=UNMARKED) for block in blocks]
                    for blocks in page_blocks
                ]
            block_counts = list(map(len, page_blocks))
            parsed = chunk.drop_columns(["html"])
            for field_idx, (name, arrow_type) in enumerate(_BLOCK_TYPES.items()):
                values = pa.array(
                    [block[field_idx] for blocks in page_blocks for block in blocks],
                    arrow_type,
                )
                parsed = parsed.append_column(
                    name, build_list_array(block_counts, values)
                )
            layouts = hash_texts(pa.array(tag_structures, pa.string())).view(np.int64)
            yield parsed.append_column(
                "layout",
                pa.array(np.where(list(map(bool, tag_structures)), layouts, NO_LAYOUT)),
            )

    parsed_df = pages.select("page_id", "url", *SHARD_KEY, "html").mapInArrow(
        parse_batches, _PARSED_SCHEMA
    )
    single_zone_expr = f"array_intersect(zones, array({UNMARKED}, {MAIN}, {ARTICLE})) IN (array({MAIN}), array({ARTICLE}))"
    return parsed_df.withColumn(
        "undeclared", F.expr(f"array_contains(hinted, true) OR NOT {single_zone_expr}")
    )


def _extract_page_text(
    page: dict, is_repeated: Sequence[bool], is_template: Sequence[bool]
) -> str:
    """Return a page's main text with boilerplate removed.

    The text comes from a declared zone, or from the best-scoring block family and the unique unmarked blocks
    around it.
    """
    texts = page["texts"]
    families = page["families"]
    has_hint = page["hinted"]
    zone_blocks = {
        zone: [i for i, block_zone in enumerate(page["zones"]) if block_zone == zone]
        for zone in (UNMARKED, MAIN, ARTICLE)
    }

    def count_chars(block_indices: list[int], is_excluded: Sequence[bool]) -> int:
        return sum(len(texts[i]) for i in block_indices if not is_excluded[i])

    prose_blocks = [i for i in zone_blocks[UNMARKED] if not page["links"][i]]
    family_scores = Counter()
    for i in (
        [i for i in prose_blocks if not is_repeated[i]]
        or [i for i in prose_blocks if not is_template[i]]
        or prose_blocks
    ):
        family_scores[families[i]] += len(texts[i])
    best_family = max(family_scores, key=family_scores.get, default=None)
    article_blocks = [i for i in prose_blocks if families[i] == best_family]
    extra_blocks = [
        i
        for i in prose_blocks
        if not is_repeated[i] and has_hint[i] <= has_hint[article_blocks[0]]
    ]
    for declared_blocks in (zone_blocks[MAIN], zone_blocks[ARTICLE]):
        non_link_blocks = [i for i in article_blocks if not page["links"][i]]
        if declared_blocks and count_chars(
            non_link_blocks, is_repeated
        ) <= TEASER_RATIO * count_chars(declared_blocks, is_template):
            article_blocks, extra_blocks = declared_blocks, []
    use_hints = not all(has_hint[i] for i in article_blocks)
    content_blocks = [
        i
        for i in article_blocks
        if not (is_template[i] or use_hints and has_hint[i] and is_repeated[i])
    ] or article_blocks
    return "\n\n".join(texts[i] for i in sorted({*content_blocks, *extra_blocks}))


def _extract_shard_texts(
    pages: pa.Table, host_counts: pa.Table | None, config: BoilerplateConfig
) -> pa.Table:
    """Apply ``_extract_page_text`` to each page in a shard."""
    page_records = pages.select(
        ["texts", "zones", "families", "links", "hinted"]
    ).to_pylist()
    texts = [
        _extract_page_text(page, *flags)
        for page, flags in zip(
            page_records, HostShard(pages, config).verdicts(host_counts)
        )
    ]
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Pages are never truncated. Null or empty HTML gives empty text, and pages without a host are grouped as
    one host. Duplicate rows and copies of a page are each extracted and do not turn their text into boilerplate.
    If two block families tie on unique text length, the first is the article. Other columns are ignored, and
    empty input gives empty output. Results do not depend on how hosts are sharded.
    """
    with_host_df = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        extract_host("url").alias("host"),
        "html",
    )
    n_shards = F.ceil(
        F.greatest(
            F.count("*") / SHARE_PAGES, F.sum(F.octet_length("html")) / SHARD_BYTES
        )
    )
    large_hosts_df, total_shards = write_with_metrics(
        with_host_df.groupBy("host")
        .agg(n_shards.alias("n_shares"))
        .where("n_shares > 1"),
        "sum(n_shares)",
    )
    with_host_df = ensure_parallelism(with_host_df)
    single_shard_df = with_host_df.join(large_hosts_df, "host", "left_anti").withColumn(
        "share", F.lit(0).cast("bigint")
    )
    texts_df = (
        _parse_html_column(single_shard_df, config)
        .groupBy("host")
        .applyInArrow(
            lambda host_pages: _extract_shard_texts(host_pages, None, config),
            _TEXTS_SCHEMA,
        )
    )
    if total_shards:
        n_partitions = max(
            total_shards // SHARDS_PER_TASK, get_parallelism(pages.sparkSession)
        )
        shard_id = F.pmod(F.xxhash64("page_id", "url", "html"), "n_shares")
        multi_shard_df = with_host_df.join(large_hosts_df, "host").withColumn(
            "share", shard_id
        )
        shards = (
            _parse_html_column(multi_shard_df, config)
            .repartition(n_partitions, *SHARD_KEY)
            .groupBy(SHARD_KEY)
        )
        cogrouped = shards.cogroup(
            compute_host_counts(shards, config).groupBy(SHARD_KEY)
        )
        texts_df = texts_df.union(
            cogrouped.applyInArrow(
                lambda shard_pages, host_counts: _extract_shard_texts(
                    shard_pages, host_counts, config
                ),
                _TEXTS_SCHEMA,
            )
        )
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
