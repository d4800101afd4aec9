"""Extract the main text of web pages using the most common content paths of each host.

Single-page extraction is error-prone, for example when a short article sits next to a long comment thread. However,
a host's pages share a few templates. Each page therefore votes for the path of its highest-scoring container, Spark
aggregates the votes per host, and a second pass extracts the text of every page from the winning paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from skyledger.llm.batches import map_slices
from skyledger.llm.columns import text_or_empty, unique_column_name
from skyledger.llm.html_blocks import Container, Page
from skyledger.llm.salting import SaltedRows
from skyledger.runtime.scratch import materialize, staging

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_EXTRACTION_TYPE = pa.struct([("text", pa.string()), ("path", pa.string())])


def extract_main_text(
    pages: DataFrame,
    min_share: float = 0.2,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``, the article extracted from each full page, and ``content_path``, the path of its container.

    A path wins if it gets at least ``min_share`` of its host's votes. Each page uses the top-voted winning path it
    contains, with ties broken alphabetically, and falls back to its own highest-scoring container. Menus, headers,
    footers, sidebars, notices, ads, forms, scripts, styles and user comments are excluded. Character references are
    decoded, whitespace is collapsed, and blocks are joined with a single space in document order.

    Null or empty HTML yields an empty string. A page whose URL is null or has no host is extracted independently.
    Duplicate rows each cast a vote and are all returned.
    """
    host_col, paths_col, result_col = (
        unique_column_name(pages, hint) for hint in ("host", "winners", "extracted")
    )
    with_host = pages.withColumn(host_col, extract_host(url_column))
    salted = SaltedRows(with_host, [host_col], [id_column, url_column])
    with staging(pages.sparkSession) as stage:
        path = map_slices(_best_paths, text_or_empty(html_column), "string")
        page_votes = with_host.filter(isnotnull(host_col)).select(
            col(host_col).alias("host"), path.alias("path")
        )
        vote_counts = stage(
            page_votes.groupBy("host", "path").agg(count("*").alias("votes"))
        ).dropna()
        host_paths = select_content_paths(vote_counts, min_share).toDF(
            host_col, paths_col
        )
        replicated_paths = materialize(
            salted.copies(salted.groups().join(host_paths, host_col))
        )

    paths = coalesce(paths_col, array().cast("array<string>"))
    content = map_slices(
        _extract_batch,
        text_or_empty(html_column),
        "struct<text: string, path: string>",
        beside=[paths],
    )
    result = salted.join_copies(replicated_paths, "left").withColumn(
        result_col, content
    )
    result = result.withColumns(
        {"text": col(result_col)["text"], "content_path": col(result_col)["path"]}
    )
    return result.drop(host_col, paths_col, result_col)


def extract_host(url_column: str) -> Column:
    return nullif(lower(regexp_extract(url_column, _HOST_PATTERN, 1)), lit(""))


def select_content_paths(votes: DataFrame, min_share: float) -> DataFrame:
    """Aggregate (host, path, votes) rows into at most 1 / ``min_share`` winning ``paths`` per host, best first."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    salted = SaltedRows(votes, ["host"], ["path"])
    winners = salted.join(salted.groups(F.sum("votes").alias("cast"))).filter(
        col("votes") / col("cast") >= min_share
    )
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return winners.groupBy("host").agg(ranked["path"].alias("paths"))


def _best_container(containers: list[Container]) -> Container:
    return max(containers, key=lambda container: container.score)


def _best_paths(pages: pa.Array) -> pa.Array:
    """Return the path of each page's highest-scoring container, or null if the page has no text."""
    best = (_best_container(Page(html).containers) for html in pages.to_pylist())
    return pa.array(
        [container.path if container.score else None for container in best], pa.string()
    )


def _extract_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    return pa.array(
        map(main_text, pages.to_pylist(), winners.to_pylist()), _EXTRACTION_TYPE
    )


def main_text(html: str, winners: list[str]) -> tuple[str, str]:
    """Return the text and path of the highest-scoring container on the first path in ``winners`` found in the page.

    Other containers on that path are included if they have identical classes or are all sections without a class.
    If a nested container has no title, a title block immediately before it is included.
    """
    page = Page(html)
    path_matches = (
        [container for container in page.containers if container.path == path]
        for path in winners
    )
    best = _best_container(next(filter(None, path_matches), page.containers))
    similar = (
        other
        for other in page.containers
        if (other.steps, other.classes) == (best.steps, best.classes)
    )
    block_indices: list[int] = []
    for part in similar if best.classes or best.steps[-1] == "section" else [best]:
        block_indices += range(
            max(part.first, block_indices[-1] + 1 if block_indices else 0), part.last
        )
    needs_title = len(best.steps) > 2 and not any(
        page.is_title[index] for index in block_indices
    )
    if (
        needs_title
        and block_indices
        and block_indices[0]
        and page.is_title[block_indices[0] - 1]
    ):
        block_indices.insert(0, block_indices[0] - 1)
    return " ".join(page.blocks[index] for index in block_indices), best.path
