"""Extract the main text of web pages using a per-host majority vote on its DOM path.

1. Each page scores its containers and votes for the paths of the highest-scoring one.
2. Votes are aggregated per host, with duplicate pages counted once. This also detects boilerplate
   (``fixtures``): containers with identical text on most of a host's pages, regardless of name.
3. Each page is parsed again with boilerplate removed, using the first winning path it contains.

A page whose comments outscore its article is therefore corrected by the host's other pages. Voting
shuffles only hashes, aggregated per path, and the result is a few numbers per host of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.llm.expressions import or_empty
from wickline.llm.page_layout import Page
from wickline.llm.workers import ship_package
from wickline.operators.joins import Lookup
from wickline.sources.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_VOTE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "path": pa.int64(),
        "loose": pa.bool_(),
        "vote": pa.bool_(),
        "wording": pa.int64(),
    }
)
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "container": pa.string(), "by_consensus": pa.bool_()}
)


@dataclass(frozen=True)
class ConsensusConfig:
    """Thresholds for selecting a host's content paths and detecting its boilerplate.

    A path wins with votes from at least ``min_votes`` pages and ``winner_percent`` of the host's
    pages, so a host can have several layouts. A container is boilerplate if it always has the same
    text and is on at least ``fixture_pages`` distinct pages and ``fixture_percent`` of the host's.
    """

    min_votes: int = 2
    winner_percent: int = 10
    fixture_pages: int = 3
    fixture_percent: int = 50


def extract_main_text(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return ``page_id, url, text, container, by_consensus`` for each ``page_id, url, html`` row.

    ``text`` is the article's blocks, whitespace-normalized and joined by blank lines. There is no
    limit on page length or nesting depth, and null or empty HTML produces empty text.
    ``container`` is the path the text was extracted from. A page with no host, or with none of its
    host's winning paths, falls back to its own highest-scoring container (the last on ties). Paths
    with equal votes are ordered exact before loose, then by hash. Null ids and duplicate rows are
    preserved, extra columns are ignored, and empty input produces an empty result.
    """
    return extract_by_layouts(pages, infer_host_layouts(pages, config))


def infer_host_layouts(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return each ``host``'s content (``winners``) and boilerplate (``fixtures``) path hashes.

    ``winners`` is sorted by votes, descending. The result can be persisted and applied to later
    pages from the same hosts.
    """
    ship_package(pages.sparkSession)
    host_pages = _with_hosts(pages).where(F.isnotnull("host")).select("host", "html")
    votes = host_pages.mapInArrow(
        _compute_vote_batches, from_arrow_schema(_VOTE_SCHEMA)
    ).distinct()
    has_constant_text = (F.count("wording") == F.count("*")) & (
        F.min("wording") == F.max("wording")
    )
    path_stats = votes.groupBy("host", "path", "loose").agg(
        F.count("*").alias("pages"),
        F.count_if("vote").alias("votes"),
        has_constant_text.alias("has_one_wording"),
    )
    path_stats = materialize(path_stats.where("pages > 1 OR votes > 0"), "tallies")
    # Every page has a body, so the highest per-path page count is the host's page count.
    host_sizes = Lookup.of(
        path_stats.groupBy("host").agg(F.max("pages").alias("host_pages")), "host"
    )

    def meets_threshold(column: str, min_count: int, min_percent: int) -> Column:
        return (F.col(column) >= min_count) & (
            100 * F.col(column) >= min_percent * F.col("host_pages")
        )

    is_common = meets_threshold("pages", config.fixture_pages, config.fixture_percent)
    is_boilerplate = F.col("has_one_wording") & is_common
    is_winner = (
        meets_threshold("votes", config.min_votes, config.winner_percent)
        & ~is_boilerplate
    )
    sort_key = F.struct((-F.col("votes")).alias("behind"), "loose", "path")
    selected_paths = host_sizes.join(path_stats, "inner", "path").where(
        is_boilerplate | is_winner
    )
    return selected_paths.groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(is_winner, sort_key)))["path"].alias(
            "winners"
        ),
        F.collect_list(F.when(is_boilerplate, F.col("path"))).alias("fixtures"),
    )


def extract_by_layouts(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract text like ``extract_main_text``, using precomputed ``infer_host_layouts`` output.

    The layouts may come from these pages or from earlier ones.
    """
    ship_package(pages.sparkSession)
    pages_with_layouts = Lookup.of(layouts, "host").join(
        _with_hosts(pages), "left", "page_id"
    )
    schema = (
        "page_id long, url string, text string, container string, by_consensus boolean"
    )
    return pages_with_layouts.drop("host").mapInArrow(_extract_batches, schema)


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")
    html = or_empty("html").cast("binary").alias("html")
    return pages.select(F.col("page_id").cast("long"), "url", host, html)


def _decode_html(batch: pa.RecordBatch) -> Iterator[str]:
    return (html.as_py().decode("utf-8-sig", "replace") for html in batch["html"])


def _compute_vote_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(
            batch["host"].to_pylist(), map(Page, _decode_html(batch)), strict=True
        )
        rows = [
            (host, page.body.digest, *vote)
            for host, page in pages
            for vote in _get_page_votes(page)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_VOTE_SCHEMA)))


def _get_page_votes(page: Page) -> Iterator[tuple[int, bool, bool, int | None]]:
    """Yield ``(path, is_loose, has_vote, text_hash)`` for each of the page's paths.

    The text hash is None for obvious article containers, so that copies of an article are not
    classified as boilerplate. The body never gets a vote: every page has one, so bare error pages
    would otherwise determine the layout for the whole host.
    """
    best, text_hashes = page.best(), {}
    if not best.prose:
        return
    non_empty = [node for node in page.containers if node.digest]
    for node in non_empty:
        is_article = (
            node.titled or node.tag in ("article", "body") or node.path in text_hashes
        )
        text_hashes[node.path] = None if is_article else node.digest
    can_vote = best is not page.body
    for path, text_hash in text_hashes.items():
        yield path, False, can_vote and path == best.path, text_hash
    if can_vote and all(
        node.path == best.path
        for node in non_empty
        if node.loose_path == best.loose_path
    ):
        yield best.loose_path, True, True, None


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        layouts = batch["winners"].to_pylist(), batch["fixtures"].to_pylist()
        for html, content_paths, boilerplate_paths in zip(
            _decode_html(batch), *layouts, strict=True
        ):
            page = Page(html, set(boilerplate_paths or ()))
            best = page.best(content_paths or ())
            rows.append(
                (page.text_of(best), best.selector(), best.lies_on(content_paths or ()))
            )
        columns = [
            batch["page_id"],
            batch["url"],
            *pa.array(rows, _EXTRACTION_TYPE).flatten(),
        ]
        yield pa.record_batch(columns, ["page_id", "url", *_EXTRACTION_TYPE.names])
