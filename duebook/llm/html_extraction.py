"""Extract the main text of web pages by removing content repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings
shared by distinct pages. Blocks covered by those substrings are removed as site template; unique
runs are kept. Ads and reader comments are also unique, so markup is used where it explicitly
identifies them or the article. Where a name only suggests boilerplate, repetition decides.

Large hosts are partitioned into shards of bounded size, each with its own suffix array. Counts are
summed across shards before any block is classified, so they exactly match those of an unsharded
host, even for rare repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.byte_words import ByteWords
from duebook.llm.host_counts import (
    RECEIVER_KEY,
    SHARD_KEY,
    compute_host_totals,
    merge_host_totals,
)
from duebook.llm.html_blocks import (
    FURNITURE,
    MIN_RUN_WORDS,
    UNDECLARED,
    Block,
    is_prose,
    parse_blocks,
)
from duebook.llm.suffix_array import TokenStream
from duebook.llm.texts import apply_text_udf
from duebook.operators.frames import broadcast_if_small, join_skewed, pin_as_table

SHARD_PAGES = 2_000
SHARD_BYTES = 32 * 1024 * 1024

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_EXTRACTION_SCHEMA = pa.schema(
    {"text": pa.string(), "template_chars": pa.int64(), "furniture_chars": pa.int64()}
)
# Unique text next to a duplicated article is treated as an ad if under this fraction of its length.
_ADVERT_SHARE = 0.25

# A block and its page frequency: the number of pages that repeat it, or 0 if below the threshold.
_CountedBlock = tuple[Block, int]


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying repeated text as site template.

    A substring counts if it has at least ``min_tokens`` tokens and appears on at least two of the
    host's pages, regardless of host size; ``min_share`` can also require a fraction of the pages.
    A block is repeated if such substrings cover ``min_cover`` of its tokens. Because articles may
    quote each other, a block inside an article must appear on ``site_wide_share`` of the pages with
    the same layout. It must also appear on at least ``site_wide_pages`` pages if the markup
    declares the article or that layout covers only a section of the host.
    """

    min_tokens: int = MIN_RUN_WORDS
    min_share: float = 0.0
    min_cover: float = 0.7
    site_wide_share: float = 0.8
    site_wide_pages: int = 4


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Two more columns count removed characters: ``template_chars`` for blocks repeated
    across the host and ``furniture_chars`` for unique blocks. Other columns are dropped.

    Pages with null HTML or no main text get an empty string, and empty input produces no rows.
    Duplicate pages and rows each keep their article, and pages without a URL are grouped as one
    host. Pages are never truncated, so a task needs tens of times the largest page's size in memory.
    """
    shards_df = _parse_and_shard_pages(pages, shard_pages)
    schema = StructType(
        [
            *shards_df.select("page_id", "url").schema,
            *from_arrow_schema(_EXTRACTION_SCHEMA),
        ]
    )

    def extract_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        extracted = pa.Table.from_pylist(
            list(_extracts(shard, totals, rules)), _EXTRACTION_SCHEMA
        )
        return pa.table(
            [shard["page_id"], shard["url"], *extracted.columns], schema.names
        )

    totals_df = compute_host_totals(
        shards_df,
        lambda shard: _Shard(shard, rules).windows(),
        lambda shard: _Shard(shard, rules).counts(),
    )
    return (
        shards_df.groupBy(*SHARD_KEY)
        .cogroup(totals_df.groupBy(*RECEIVER_KEY))
        .applyInArrow(extract_shard, schema)
    )


def _parse_and_shard_pages(pages: DataFrame, shard_pages: int) -> DataFrame:
    """Parse pages into ``blocks``, partitioned by ``host`` and ``shard``. All passes reuse this shuffle."""
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    with_host_df = pages.select("page_id", "url", "html", host.alias("host"))
    n_bytes = zeroifnull(F.sum(octet_length("html")))
    required_shards = greatest(count("*") / shard_pages, n_bytes / SHARD_BYTES)
    host_stats_df = with_host_df.groupBy("host").agg(
        count("*").alias("host_pages"),
        n_bytes.alias("host_bytes"),
        ceil(required_shards).cast("int").alias("n_shards"),
    )

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_serialize_blocks(parse_blocks(html)) for html in html_batch.to_pylist()],
            pa.binary(),
        )

    return (
        join_skewed(
            with_host_df, broadcast_if_small(pin_as_table(host_stats_df)), ["host"]
        )
        .withColumn(
            "shard", pmod(xxhash64("page_id", "url", "html"), "n_shards").cast("int")
        )
        .withColumn("blocks", apply_text_udf(parse_batch, "binary", col("html")))
        .drop("html")
        .repartition(*SHARD_KEY)
    )


def _serialize_blocks(blocks: Sequence[Block]) -> bytes:
    """Serialize and compress blocks as one text line each, a blank line, then all numeric fields."""
    text_bytes = "".join(f"\n{block.text}" for block in blocks).encode()
    numeric_bytes = np.array([block[1:] for block in blocks], "<u4").tobytes()
    return zstandard.compress(text_bytes + b"\n\n" + numeric_bytes)


class _Shard:
    """A shard's blocks as one token stream, with each block encoded as its path and then its words."""

    def __init__(self, rows: pa.Table, rules: TemplateRules):
        pages = [
            zstandard.decompress(payload).split(b"\n\n", 1)
            for payload in rows["blocks"].to_pylist()
        ]
        text_bytes, numeric_bytes = (
            b"".join(parts) for parts in zip(*pages, strict=True)
        )
        self._texts = text_bytes.split(b"\n")[1:]
        self._numbers = np.frombuffer(numeric_bytes, "<u4").reshape(
            -1, len(Block._fields) - 1
        )
        self.n_blocks = [page_text.count(b"\n") for page_text, _ in pages]
        self.paths = self._numbers[:, 0].astype(np.uint64)

        words = ByteWords.of(pa.array(self._texts, pa.large_binary()))
        block_pages = np.repeat(np.arange(len(pages), dtype=np.int32), self.n_blocks)
        tokens = np.insert(words.hashes(), words.firsts[:-1], self.paths)
        token_pages = np.repeat(block_pages, np.diff(words.firsts) + 1)
        self.starts = words.firsts[:-1] + np.arange(len(block_pages))
        self.stream = TokenStream(tokens, token_pages, rules.min_tokens)
        # Each path also counts as a window, as does each ambiguous block regardless of length.
        self.doubted = np.flatnonzero(self._numbers[:, -1])
        block_hashes = np.array(
            [xxhash.xxh3_64_intdigest(self._texts[n]) for n in self.doubted], "u8"
        )
        self.wholes = TokenStream(block_hashes, block_pages[self.doubted], 1)
        self._streams = (
            self.stream,
            TokenStream(self.paths, block_pages, 1),
            self.wholes,
        )

    def blocks(self) -> list[Block]:
        return list(
            map(Block, map(bytes.decode, self._texts), *self._numbers.T.tolist())
        )

    def windows(self) -> np.ndarray:
        return np.concatenate([stream.windows() for stream in self._streams])

    def counts(self, min_pages: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct windows in ascending order and their page counts."""
        stream_counts = zip(
            *(stream.shared_windows(min_pages) for stream in self._streams), strict=True
        )
        windows, n_pages = map(np.concatenate, stream_counts)
        order = np.argsort(windows)
        return windows[order], n_pages[order]


def _extracts(rows: pa.Table, totals: pa.Table, rules: TemplateRules) -> Iterator[dict]:
    shard = _Shard(rows, rules)
    host_pages = rows["host_pages"][0].as_py()
    windows, n_pages = shard.counts(min_pages=1 if totals.num_rows else 2)
    n_pages = merge_host_totals(n_pages, totals)
    windows = windows[n_pages > 1]
    n_pages = n_pages[n_pages > 1]
    meets_min_share = n_pages >= round(rules.min_share * host_pages, 6)
    repeats = windows[meets_min_share], n_pages[meets_min_share]
    coverage = shard.stream.coverage(*repeats)
    starts = shard.starts
    sizes = np.diff(starts, append=len(coverage))
    # A block's frequency is the highest page count reached by at least ``min_cover`` of its tokens.
    freqs = np.zeros(len(starts), np.int64)
    required_tokens = np.ceil(rules.min_cover * sizes).astype(np.int64)
    for n in np.flatnonzero(
        np.add.reduceat(np.sign(coverage), starts) >= required_tokens
    ):
        freqs[n] = np.sort(coverage[starts[n] : starts[n] + sizes[n]])[
            -required_tokens[n]
        ]
    effective_freqs = freqs.copy()
    effective_freqs[shard.doubted] = np.maximum(
        freqs[shard.doubted], shard.wholes.coverage(*repeats)
    )

    blocks = list(zip(shard.blocks(), freqs.tolist(), strict=True))
    is_path = np.isin(windows, np.unique(shard.paths))
    path_freqs = dict(
        zip(windows[is_path].tolist(), n_pages[is_path].tolist(), strict=True)
    )
    for start, end in pairwise(np.cumulative_sum(shard.n_blocks, include_initial=True)):
        page_blocks = _filter_ambiguous_blocks(
            blocks[start:end], effective_freqs[start:end]
        )
        article = _select_article_blocks(
            page_blocks,
            _compute_site_wide_threshold(page_blocks, path_freqs, host_pages, rules),
            rules,
        )
        article_block_ids = set(map(id, article))
        removed = [
            (block, freq)
            for block, freq in blocks[start:end]
            if id(block) not in article_block_ids
        ]
        yield {
            "text": "\n".join(block.text for block in article),
            "template_chars": _count_chars([block for block, freq in removed if freq]),
            "furniture_chars": _count_chars(
                [block for block, freq in removed if not freq]
            ),
        }


def _filter_ambiguous_blocks(
    blocks: Sequence[_CountedBlock], effective_freqs: np.ndarray
) -> list[_CountedBlock]:
    """Mark ambiguous elements as boilerplate based on page frequency.

    An element is kept if over a third of its text is repeated no more often than the article.
    Outside a declared article only prose counts, since a hint is enough to discard labels there.
    """
    if not any(block.doubt and block.zone != FURNITURE for block, _ in blocks):
        return list(blocks)
    zone, main_blocks = _select_main_zone(
        [(block, freq) for (block, _), freq in zip(blocks, effective_freqs.tolist())]
    )
    candidates = [
        (block, freq)
        for block, freq in main_blocks
        if zone > UNDECLARED or is_prose(block.text)
    ]
    unambiguous = [
        (len(block.text), freq) for block, freq in candidates if not block.doubt
    ]
    article_freq = (
        max(unambiguous)[1]
        if unambiguous
        else min((freq for _, freq in candidates), default=0)
    )
    group_scores: Counter[int] = Counter()
    for block, freq in candidates:
        group_scores[block.doubt] += (
            len(block.text) if freq <= article_freq else -len(block.text) // 2
        )
    content_groups = {0, *(+group_scores)}
    return [
        (
            block if block.doubt in content_groups else block._replace(zone=FURNITURE),
            freq,
        )
        for block, freq in blocks
    ]


def _compute_site_wide_threshold(
    blocks: Sequence[_CountedBlock],
    path_freqs: Mapping[int, int],
    host_pages: int,
    rules: TemplateRules,
) -> float:
    """Return the frequency at which a block is on nearly all pages with this page's layout.

    The number of such pages is estimated as the larger of the highest block frequency and the
    number of pages with text at the DOM path of the longest less frequent paragraph. If there is no
    such paragraph near the headline, the page is a duplicate and the host's page count is used.
    """
    max_freq = max((freq for _, freq in blocks), default=0)
    by_length = sorted(
        _select_main_zone(blocks)[1], key=lambda pair: -len(pair[0].text)
    )
    body = next((block for block, freq in by_length if freq < max_freq), None)
    host_threshold = rules.site_wide_share * host_pages
    if (
        body is None
        or not _is_paragraph(body, rules)
        or body.kinship < by_length[0][0].kinship
    ):
        return host_threshold
    section_threshold = rules.site_wide_share * max(
        max_freq, path_freqs.get(body.path, 1)
    )
    return min(host_threshold, max(section_threshold, rules.site_wide_pages))


def _select_main_zone(
    blocks: Sequence[_CountedBlock],
) -> tuple[int, list[_CountedBlock]]:
    zone = max([UNDECLARED, *(block.zone for block, _ in blocks)])
    return zone, [(block, freq) for block, freq in blocks if block.zone == zone]


def _select_article_blocks(
    blocks: Sequence[_CountedBlock], site_wide_threshold: float, rules: TemplateRules
) -> list[Block]:
    """Select the blocks to keep for one page, considering only its highest-ranked zone."""
    zone, blocks = _select_main_zone(blocks)
    if zone == UNDECLARED:
        return _select_unique_runs(blocks, site_wide_threshold, rules)
    content_blocks = [
        block
        for block, freq in blocks
        if freq < max(site_wide_threshold, rules.site_wide_pages)
    ]
    all_blocks = [block for block, _ in blocks]
    # If most of a declared article is on nearly every page, the pages are duplicates, so keep it all.
    return (
        content_blocks
        if 2 * _count_chars(content_blocks) >= _count_chars(all_blocks)
        else all_blocks
    )


def _select_unique_runs(
    blocks: Sequence[_CountedBlock], site_wide_threshold: float, rules: TemplateRules
) -> list[Block]:
    """Select the article blocks of a page whose markup does not declare an article."""
    chars_by_freq: Counter[int] = Counter()
    for block, freq in blocks:
        chars_by_freq[freq] += len(block.text)
    content_freqs = [
        freq for freq in sorted(chars_by_freq) if freq < site_wide_threshold
    ]
    content_freqs = [
        freq for freq in content_freqs if not _is_section_template(blocks, freq, rules)
    ]
    # The frequency with the most text estimates the page's duplicate count. Text at or below that
    # frequency is treated as unique.
    article_freq = max(
        content_freqs, key=chars_by_freq.get, default=min(chars_by_freq, default=0)
    )
    unique = [block for block, freq in blocks if freq <= article_freq]
    if not unique:
        return []

    # Use the smallest element containing the headline and most of the unique text. Also keep blocks
    # with the same DOM path as its longest paragraph, even if another page quotes them.
    unique.sort(key=attrgetter("kinship"), reverse=True)
    cumulative_chars = np.cumsum([len(block.text) for block in unique])
    min_shared_ancestors = unique[
        np.searchsorted(cumulative_chars, cumulative_chars[-1] / 2, side="right")
    ].kinship
    body = max(
        unique,
        key=lambda block: (block.kinship >= min_shared_ancestors, len(block.text)),
    )
    return [
        block
        for block, freq in blocks
        if (freq <= article_freq and block.kinship >= min_shared_ancestors)
        or (
            block.path == body.path
            and (freq <= article_freq or freq < site_wide_threshold)
        )
    ]


def _is_section_template(
    blocks: Sequence[_CountedBlock], freq: int, rules: TemplateRules
) -> bool:
    """Return whether text at this frequency is a section template rather than a duplicated article.

    A template surrounds less frequent paragraphs, or follows them if they are too long to be an ad.
    Unlike edits and comments, those paragraphs have a different DOM path from the repeated text and
    are at least as close to the headline.
    """
    if freq < rules.site_wide_pages:
        return False
    indices = [n for n, (_, block_freq) in enumerate(blocks) if block_freq == freq]
    repeated = [blocks[n][0] for n in indices]
    longest = max(repeated, key=lambda block: len(block.text))
    less_frequent = {
        n: block
        for n, (block, block_freq) in enumerate(blocks[: indices[-1]])
        if block_freq < freq
        and block.path != longest.path
        and block.kinship >= longest.kinship
    }
    if not any(_is_paragraph(block, rules) for block in less_frequent.values()):
        return False
    encloses_paragraph = any(
        n > indices[0] and _is_paragraph(block, rules)
        for n, block in less_frequent.items()
    )
    # An ad inside a duplicated article is also enclosed, but by the headline or body paragraphs.
    first = repeated[0]
    is_separate = first.path != longest.path and first.kinship <= longest.kinship
    return (encloses_paragraph and is_separate) or _count_chars(
        [*less_frequent.values()]
    ) >= _ADVERT_SHARE * _count_chars(repeated)


def _is_paragraph(block: Block, rules: TemplateRules) -> bool:
    return block.text.count(" ") + 1 >= rules.min_tokens


def _count_chars(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)
