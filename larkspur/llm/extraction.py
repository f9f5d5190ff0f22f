"""Extract the main text of web pages by detecting each host's template with a suffix array.

The token streams of a host's pages are concatenated and their suffixes sorted. Token runs (n-grams) shared by many
distinct pages form the template: blocks they cover are boilerplate, and unique runs are content. Markup heuristics
handle what repetition cannot reveal, such as reader comments or boilerplate on single-page hosts (see `html_blocks`).

Large hosts are randomly split into parts of bounded size. Each part's suffix array generates candidate runs, which are
then counted in every part, so the template does not depend on how the host was split. Pages are shuffled once.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larkspur.functions.hashing import random_int
from larkspur.functions.quoting import named
from larkspur.llm.batches import (
    Batches,
    groups,
    map_arrow_partitions,
    lengths_to_offsets,
    reduce_windows,
    run_start_mask,
    window_hashes,
    word_hashes,
)
from larkspur.llm.documents import as_id, as_text
from larkspur.llm.html_blocks import Block, HtmlBlockParser, select_article_blocks
from larkspur.operators.aggregation import aggregate
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.layout import cpu_bound_partition_count, spread
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PART_KEYS = ("host", "part")
_PAGE_METADATA_SCHEMA = (
    "page_id long, url string, host string, part long, n_parts long, host_pages long"
)
_BLOCKS_SCHEMA = "texts string, paths string, zones binary, link_chars array<int>"
_RUN_COUNTS_SCHEMA = (
    "site string, n_pieces long, site_pages long, run long, n_pages long"
)
_ARTICLES_SCHEMA = "page_id long, url string, text string, n_template_chars long"
_ROW_BYTES = 100
_PARTS_PER_TASK = 4

# A part reports a run once it reaches this fraction of the threshold. Unreported counts across all parts therefore sum
# to less than this fraction, so the reported counts of a template run always reach the remainder of the threshold.
_MIN_REPORTED_SHARE = 0.25


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    min_tokens: int = 6,
    min_share: float = 0.1,
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and `n_template_chars` (characters covered by the template).

    A host's template consists of all runs of at least `min_tokens` words and block tags that occur on at least two
    distinct pages and at least `min_share` of its pages. Blocks are joined in page order with a single space.

    Null pages, empty pages and pages without an article produce empty text. Malformed HTML is parsed on a best-effort
    basis. Pages without a host do not share a template. Rows with null or duplicate IDs are processed normally, and
    extra columns are ignored.
    """
    partitioned_pages, n_bytes = _partition_pages(
        pages, id_column, url_column, html_column, part_bytes
    )
    parts = _parse_pages(partitioned_pages).repartition(
        cpu_bound_partition_count(pages) + n_bytes // (_PARTS_PER_TASK * part_bytes),
        *_PART_KEYS,
    )
    templates = _find_templates(
        parts,
        _find_template_candidates(parts, min_tokens, min_share),
        min_tokens,
        min_share,
    )
    return _apply_with_host_runs(
        parts,
        templates,
        partial(_extract_articles, min_tokens=min_tokens),
        _ARTICLES_SCHEMA,
    )


def find_repeated_runs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    copy_counts: np.ndarray,
    length: int,
    min_pages: float = 2,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one position and the page count for each run of `length` tokens found on at least `min_pages` pages.

    Pages are weighted by `copy_counts`. Suffixes are sorted by prefix doubling only to a depth of `length`, since any
    longer repeat is a chain of such runs.
    """

    def dense_rank(keys: np.ndarray) -> np.ndarray:
        return np.unique(keys, return_inverse=True)[1]

    ranks = reduce_windows(
        dense_rank(tokens),
        length,
        lambda left, right: dense_rank(left * len(tokens) + right),
    )
    pages = np.repeat(np.arange(len(copy_counts)), np.diff(offsets))[: len(ranks)]
    within_page = np.arange(len(ranks)) + length <= offsets[pages + 1]
    starts = np.flatnonzero(
        within_page & (np.bincount(ranks, copy_counts[pages])[ranks] >= min_pages)
    )
    suffix_array = starts[np.argsort(ranks[starts], kind="stable")]

    # Identical runs are adjacent in the suffix array, with their occurrences grouped by page.
    deduplicated = suffix_array[
        run_start_mask(ranks[suffix_array], pages[suffix_array])
    ]
    group_starts = np.flatnonzero(run_start_mask(ranks[deduplicated]))
    n_pages = np.add.reduceat(copy_counts[pages[deduplicated]], group_starts)
    return (
        deduplicated[group_starts][n_pages >= min_pages],
        n_pages[n_pages >= min_pages],
    )


def _partition_pages(
    pages: DataFrame, id_column: str, url_column: str, html_column: str, part_bytes: int
) -> tuple[DataFrame, int]:
    """Return the pages with `host` and `part` columns, and their estimated total size in bytes.

    `n_parts` and `host_pages` are null unless the host is split into multiple parts.
    """
    normalised = spread(pages).select(
        as_id(id_column).alias("page_id"),
        named(url_column).cast("string").alias("url"),
        regexp_extract(lower(as_text(url_column)), _HOST_PATTERN, 1).alias("host"),
        as_text(html_column).alias("html"),
    )
    size_exprs = {
        "bytes": f"sum(octet_length(html) + {_ROW_BYTES})",
        "host_pages": "count(*)",
    }
    host_sizes = materialize(aggregate(normalised, ["host"], size_exprs))
    split_hosts = host_sizes.selectExpr(
        "host", f"ceil(bytes / {part_bytes}) AS n_parts", "host_pages"
    ).where("n_parts > 1")
    part = random_int(coalesce("n_parts", lit(1)), 0, "page_id", "url", "html")
    return (
        join_lookup(normalised, split_hosts, ["host"]).withColumn("part", part),
        collect_aggregates(host_sizes, ["nvl(sum(bytes), 0)"])[0],
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with its parsed block fields. `texts` and `paths` hold one line per block."""
    metadata_columns = ["page_id", "url", "host", "part", "n_parts", "host_pages"]

    def blocks_to_columns(blocks: list[Block]) -> tuple:
        texts, paths, zones, link_chars = zip(*blocks or [Block("", "", 0, 0)])
        return "\n".join(texts), "\n".join(paths), bytes(zones), link_chars

    def parse_partition(batches: Batches) -> Iterator[list]:
        parser = HtmlBlockParser()
        for batch in batches:
            parsed = (
                blocks_to_columns(parser.blocks(page.as_py())) for page in batch["html"]
            )
            yield [*batch.select(metadata_columns).columns, *zip(*parsed)]

    return map_arrow_partitions(
        pages, parse_partition, f"{_PAGE_METADATA_SCHEMA}, {_BLOCKS_SCHEMA}"
    )


def _tokenize_pages(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, block offsets and page offsets. Each block's words are enclosed by two tag tokens."""
    texts, paths = (pc.split_pattern(part[name], "\n") for name in ("texts", "paths"))
    tags = pc.binary_join_element_wise("<", paths.flatten(), ">", "")
    tokens, block_offsets = word_hashes(
        pc.binary_join_element_wise(tags, texts.flatten(), tags, " ")
    )
    return (
        tokens,
        block_offsets,
        block_offsets[lengths_to_offsets(texts.value_lengths().to_numpy())],
    )


def _find_template_candidates(
    parts: DataFrame, min_tokens: int, min_share: float
) -> DataFrame:
    """Find candidate template `run` hashes for each host (`site`) using per-part suffix arrays."""

    def find_partition_candidates(batches: Batches) -> Iterator[list]:
        for part in groups(batches, _PART_KEYS):
            host, n_parts, host_pages = (
                part[name][0].as_py() for name in ("host", "n_parts", "host_pages")
            )
            codes = (
                pc.binary_join_element_wise(part["texts"], part["paths"], "\n")
                .dictionary_encode()
                .indices
            )
            _, distinct_rows, copy_counts = np.unique(
                codes.to_numpy(), return_index=True, return_counts=True
            )
            # On a split host, a run seen on only one page here may also occur in another part.
            min_distinct = 1 if n_parts else 2
            if not host or len(distinct_rows) < min_distinct:
                continue
            tokens, _, offsets = _tokenize_pages(part.take(distinct_rows))
            min_pages = max(_MIN_REPORTED_SHARE * min_share * len(part), min_distinct)
            positions, n_pages = find_repeated_runs(
                tokens, offsets, copy_counts, min_tokens, min_pages
            )
            host_columns = (
                [value] * len(positions)
                for value in (host, n_parts or 1, host_pages or len(part))
            )
            yield [
                *host_columns,
                window_hashes(tokens, min_tokens).view(np.int64)[positions],
                n_pages,
            ]

    reported_shares = _aggregate_host_shares(
        map_arrow_partitions(
            parts.sortWithinPartitions(*_PART_KEYS),
            find_partition_candidates,
            _RUN_COUNTS_SCHEMA,
        )
    )
    return reported_shares.where(col("share") >= (1 - _MIN_REPORTED_SHARE) * min_share)


def _find_templates(
    parts: DataFrame, nominees: DataFrame, min_tokens: int, min_share: float
) -> DataFrame:
    """Return the candidates that occur on two or more distinct pages and whose exact `share` reaches `min_share`."""
    schema = f"{_RUN_COUNTS_SCHEMA}, least_digest long, greatest_digest long"
    counts = _apply_with_host_runs(
        parts, nominees, partial(_count_candidate_pages, min_tokens=min_tokens), schema
    )
    pages_differ = (F.min("least_digest") < F.max("greatest_digest")).alias(
        "pages_differ"
    )
    return _aggregate_host_shares(counts, pages_differ).where(
        col("pages_differ") & (col("share") >= min_share)
    )


def _aggregate_host_shares(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    share = (F.sum("n_pages") / col("site_pages")).alias("share")
    return counts.groupBy("site", "n_pieces", "site_pages", "run").agg(
        share, *extra_aggs
    )


def _apply_with_host_runs(
    parts: DataFrame,
    runs: DataFrame,
    func: Callable[[pa.RecordBatch, pa.Table], pa.Table | None],
    schema: str,
) -> DataFrame:
    """Cogroup each part with its host's runs and apply `func`, skipping empty parts."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_cogroup(part: pa.Table, host_runs: pa.Table) -> pa.Table:
        result = (
            func(part.combine_chunks().to_batches()[0], host_runs)
            if len(part)
            else None
        )
        return empty_table if result is None else result

    replicated_runs = runs.withColumn(
        "piece", expr("explode(sequence(0L, n_pieces - 1))")
    )
    return (
        parts.groupBy(*_PART_KEYS)
        .cogroup(replicated_runs.groupBy("site", "piece"))
        .applyInArrow(process_cogroup, schema)
    )


def _find_occurrences(
    tokens: np.ndarray, offsets: np.ndarray, runs: pa.Table, length: int
) -> tuple[np.ndarray, ...]:
    """Return the token position, row index in `runs` and page index of each occurrence that lies within one page."""
    matches = pc.index_in(
        window_hashes(tokens, length).view(np.int64), runs["run"].combine_chunks()
    )
    run_indices = matches.fill_null(-1).to_numpy().astype(np.int64)
    positions = np.flatnonzero(run_indices >= 0)
    pages = np.searchsorted(offsets, positions, "right") - 1
    within_page = positions + length <= offsets[pages + 1]
    return (
        positions[within_page],
        run_indices[positions[within_page]],
        pages[within_page],
    )


def _count_candidate_pages(
    part: pa.RecordBatch, nominees: pa.Table, min_tokens: int
) -> pa.Table | None:
    """Return the page count and the minimum and maximum page text digest for each candidate found in the part."""
    if not len(nominees):
        return None
    tokens, _, offsets = _tokenize_pages(part)
    _, run_indices, pages = _find_occurrences(tokens, offsets, nominees, min_tokens)
    pair_keys = np.sort(run_indices * len(part) + pages)
    run_indices, pages = np.divmod(pair_keys[run_start_mask(pair_keys)], len(part))
    group_starts = np.flatnonzero(run_start_mask(run_indices))
    texts = part["texts"].cast(pa.binary()).to_pylist()
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64).view(
        np.int64
    )[pages]
    keys = {
        name: nominees[name].take(run_indices[group_starts])
        for name in ("site", "n_pieces", "site_pages", "run")
    }
    stats = {
        "n_pages": np.diff(group_starts, append=len(run_indices)),
        "least_digest": np.minimum.reduceat(digests, group_starts),
        "greatest_digest": np.maximum.reduceat(digests, group_starts),
    }
    return pa.table(keys | stats)


def _compute_block_shares(
    part: pa.RecordBatch, template: pa.Table, min_tokens: int
) -> np.ndarray:
    """Return the minimum page share over each block's words, or 0 if the template does not cover the whole block."""
    if not len(template):
        return np.zeros(pc.sum(pc.binary_length(part["zones"])).as_py())
    tokens, block_offsets, page_offsets = _tokenize_pages(part)
    positions, run_indices, _ = _find_occurrences(
        tokens, page_offsets, template, min_tokens
    )
    run_shares = np.zeros(len(tokens) + min_tokens - 1)
    run_shares[positions + min_tokens - 1] = template["share"].to_numpy()[run_indices]
    token_shares = reduce_windows(run_shares, min_tokens, np.maximum)
    token_shares[block_offsets[:-1]] = token_shares[block_offsets[1:] - 1] = 1
    return np.minimum.reduceat(token_shares, block_offsets[:-1])


def _extract_articles(
    part: pa.RecordBatch, template: pa.Table, min_tokens: int
) -> pa.Table:
    n_pages = part["host_pages"][0].as_py() or len(part)
    all_shares = iter(_compute_block_shares(part, template, min_tokens).tolist())
    articles, n_template_chars = [], []
    for page in part.select(["texts", "paths", "zones", "link_chars"]).to_pylist():
        texts = page["texts"].split("\n")
        paths = page["paths"].split("\n")
        blocks = list(map(Block, texts, paths, page["zones"], page["link_chars"]))
        shares = [next(all_shares) for _ in blocks]
        articles.append(
            " ".join(
                block.text for block in select_article_blocks(blocks, shares, n_pages)
            )
        )
        n_template_chars.append(
            sum(len(block.text) for block, share in zip(blocks, shares) if share)
        )
    article_columns = {"text": articles, "n_template_chars": n_template_chars}
    return pa.table({"page_id": part["page_id"], "url": part["url"], **article_columns})
