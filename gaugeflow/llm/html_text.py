"""Extract the main text of web pages using text-to-tag ratios.

Prose has many characters per tag, while menus have few (Weninger, Hsu and Han, "CETR: Content
Extraction via Tag Ratios", 2010). The per-line ratios are smoothed with a Gaussian kernel and split
into two clusters. The dense cluster selects regions rather than individual lines, so an article
keeps its headings and short paragraphs. Link text, and lines marked up as menus, adverts or
comments, count as tags with no text.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import text_or_empty
from gaugeflow.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    IN_ARTICLE,
    IN_MAIN,
    Line,
    Page,
)
from gaugeflow.llm.tasks import each_value

# A region with less than this fraction of the top region's dense text is a teaser or a notice.
_MINOR_SHARE = 0.25


def extract_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add the main `text` of each full page and its length `n_chars`, without a shuffle.

    Whitespace within a block is collapsed to one space, and blocks are separated by a blank line.
    Null or empty pages, and pages with no main content, give an empty string. Malformed HTML is
    parsed on a best-effort basis. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Existing `text` and `n_chars` columns are overwritten.
    `sigma` is the standard deviation of the smoothing kernel, in lines.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html, sigma) for html in each_value(html_batch)),
            pa.string(),
        )

    extracted = pages.withColumn("text", extract_text_udf(text_or_empty(html_column)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    lines = page.lines
    candidates = _find_candidate_lines(lines)
    ratios = np.zeros(len(lines))
    ratios[candidates] = [
        lines[i].own_chars / max(1, lines[i].tags) for i in candidates
    ]
    if not ratios.any():
        return ""
    # Use a log scale so that one very long paragraph does not make the others look sparse.
    density = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = density >= two_cluster_threshold(density)
    return "\n\n".join(
        line.text for line in _select_content_lines(page, candidates, is_dense.tolist())
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the values."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def two_cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold that lies midway between the means of the two clusters it separates.

    The lower cluster always includes an extra zero, representing a line with no text, so a page
    containing only content is not forced into two clusters.
    """
    threshold, seen = values.max() / 2, set()
    while threshold not in seen:
        seen.add(threshold)
        low = values[values < threshold]
        high = values[values >= threshold]
        threshold = (low.sum() / (len(low) + 1) + high.sum() / len(high)) / 2
    return threshold


def _find_candidate_lines(lines: list[Line]) -> list[int]:
    """Return candidate line indices, limited to an article or main element unless it is a teaser."""
    wrapper_id = _find_content_wrapper(lines)
    candidates = [
        i for i, line in enumerate(lines) if line.context.furniture in (0, wrapper_id)
    ]
    total_chars = sum(lines[i].own_chars for i in candidates)
    for marking in (IN_ARTICLE, IN_MAIN):
        marked = [i for i in candidates if lines[i].context.marking >= marking]
        has_title = any(_is_title(lines[i]) for i in marked)
        if (
            has_title
            or sum(lines[i].own_chars for i in marked) > _MINOR_SHARE * total_chars
        ):
            return marked
    return candidates


def _find_content_wrapper(lines: list[Line]) -> int:
    """Return the id of a boilerplate element (e.g. a form) wrapping the title and most text, or 0."""
    wrapper_id = min(
        (line.context.furniture for line in lines if _is_title(line)), default=0
    )
    char_counts = [
        line.own_chars
        for line in lines
        if line.context.furniture == wrapper_id and line.own_chars
    ]
    has_most_text = len(char_counts) > 2 and 2 * sum(char_counts) > sum(
        line.own_chars for line in lines
    )
    return wrapper_id if has_most_text else 0


def _select_content_lines(
    page: Page, candidates: list[int], is_dense: list[bool]
) -> list[Line]:
    """Select the candidate lines in and between the regions that contain dense text."""
    lines, dense_chars = page.lines, Counter()
    for i in candidates:
        dense_chars[lines[i].context.region] += is_dense[i] * lines[i].own_chars
    min_chars = max(1, _MINOR_SHARE * max(dense_chars.values()))
    regions = [
        region for region, chars in dense_chars.most_common() if chars >= min_chars
    ]
    if not regions:
        return []
    title_index = next((i for i in candidates if _is_title(lines[i])), None)
    if title_index is not None:
        regions = _find_nearest_regions(
            page, lines[title_index].context.region, regions
        )
    selected_regions = set(regions)
    content_span = _expand_region(page, regions[0], title_index, is_dense)

    def is_content_line(i: int) -> bool:
        context = lines[i].context
        is_prose = (is_dense[i] or context.block not in CONTAINER_TAGS) and not lines[
            i
        ].is_link_list
        return (
            i in content_span
            or context.region in selected_regions
            and bool(context.marking or is_prose)
        )

    content_positions = [
        position for position, i in enumerate(candidates) if is_content_line(i)
    ]
    if not content_positions:
        return []
    start = content_positions[0]
    while start and lines[candidates[start - 1]].context.block in HEADING_TAGS:
        start -= 1
    selected_lines = (lines[i] for i in candidates[start : content_positions[-1] + 1])
    return [
        line
        for line in selected_lines
        if line.context.marking == IN_ARTICLE or not line.is_link_list
    ]


def _find_nearest_regions(
    page: Page, title_region: int, regions: list[int]
) -> list[int]:
    """Return the regions sharing the smallest container with the title, to exclude comments."""
    for span in page.outwards(title_region):
        contained_regions = [
            r for r in regions if page.spans[r][0] in span and page.spans[r][-1] in span
        ]
        if contained_regions:
            return contained_regions
    return regions


def _expand_region(
    page: Page, region: int, title_index: int | None, is_dense: list[bool]
) -> range:
    """Expand a region's content span while the added lines are mostly dense and have no link list."""
    content_span = range(0)
    for span in page.outwards(region):
        added = [
            *range(span.start, content_span.start),
            *range(content_span.stop, span.stop),
        ]
        is_sparse = content_span and 2 * sum(is_dense[i] for i in added) < len(added)
        if is_sparse or any(
            page.lines[i].is_link_list for i in (added if content_span else span)
        ):
            break
        content_span = span
        if (
            title_index is not None
            and title_index in content_span
            or page.lines[content_span.start].context.marking
        ):
            break
    return content_span


def _is_title(line: Line) -> bool:
    return line.context.block == "h1" and line.own_chars > 0
