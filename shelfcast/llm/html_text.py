"""Main-text extraction based on a page's line-block distribution.

A page is converted to text lines, with blank lines in place of dense markup. The sliding-window sum
of line lengths (text density) rises sharply at the start of the article and drops at its end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import sanitize_text
from shelfcast.llm.html_lines import IN_ARTICLE, Line, extract_text_lines
from shelfcast.llm.tasks import Columns, map_texts

_SIBLING_DISTANCE = 2
_WEIGHT_OUTSIDE_ARTICLE = 0.1
# Maximum weighted length of a block outside the article, as a fraction of ``enough_chars``.
_MAX_BLOCK_SHARE_OUTSIDE_ARTICLE = 0.75


@dataclass(frozen=True)
class LineBlockSettings:
    """Density thresholds. A region is dense if a sum over ``window`` lines reaches ``surge`` times the page's peak.

    The threshold is capped at ``enough_chars`` so that one very long block does not exclude the others.
    """

    window: int = 3
    surge: float = 0.4
    enough_chars: int = 200


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each ``page_id, url, html`` row.

    The text contains the article's blocks in document order, one per line, with character references
    decoded and whitespace collapsed. Null pages and pages with only markup, links and boilerplate produce
    an empty string. Ids and URLs are passed through, including nulls and duplicates. No shuffle is needed.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html, settings) for html in batch["html"].to_pylist()
        ]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return map_texts(
        df, extract_batch, "page_id long, url string, text string, n_chars long", "html"
    )


def extract_page_text(
    html: str, settings: LineBlockSettings = LineBlockSettings()
) -> str:
    """Return the text from the first dense region, or its preceding title, through the last dense region."""
    lines, lengths = _build_line_layout(list(extract_text_lines(html)), settings)
    prefix_sums = [0, *accumulate(lengths)]
    density = [
        prefix_sums[end] - prefix_sums[max(end - settings.window, 0)]
        for end in range(1, len(prefix_sums))
    ]
    regions = [
        list(run)
        for has_text, run in groupby(range(len(density)), lambda i: density[i] > 0)
        if has_text
    ]
    if not regions:
        return ""
    threshold = min(settings.surge * max(density), settings.enough_chars)
    dense_regions = [
        idx
        for idx, region in enumerate(regions)
        if max(density[i] for i in region) >= threshold
    ]
    titles = [
        (idx, lines[i])
        for idx, region in enumerate(regions)
        for i in region
        if lines[i] and lines[i].is_title
    ]
    title_regions = [
        idx
        for idx, title in titles
        if idx == dense_regions[0] - 1 or title.standing == IN_ARTICLE
    ]
    first_region = min([dense_regions[0], *title_regions])
    start_line = regions[first_region][0]
    end_line = regions[dense_regions[-1]][-1] + 1
    return "\n".join(lines[i].text for i in range(start_line, end_line) if lengths[i])


def _build_line_layout(
    lines: list[Line], settings: LineBlockSettings
) -> tuple[list[Line | None], list[int]]:
    """Return the lines, padded with blanks (None) for the markup between them, and their weighted lengths.

    Tags only affect weighting. Inside an article, markup produces half as many blanks, a link list collapses
    to one blank, and an isolated link is kept. If the page has an <article> or <main> element, text outside it
    is weighted by 0.1 and capped, so a single such block cannot form a dense region next to a full article.
    """
    max_scope = max((line.standing for line in lines), default=0)
    max_outside_length = _MAX_BLOCK_SHARE_OUTSIDE_ARTICLE * settings.enough_chars
    padded_lines, lengths, prev_scope = [], [], None
    for (scope, link_heavy), run in groupby(
        lines, lambda line: (line.standing, _is_link_heavy(line))
    ):
        run = list(run)
        is_link_list = (
            link_heavy and scope == IN_ARTICLE and len(run) >= settings.window
        )
        for line in run[:1] if is_link_list else run:
            gap = max(line.distance - _SIBLING_DISTANCE, 0) * (
                1 if scope == IN_ARTICLE else 2
            )
            num_blanks = gap if scope == prev_scope else settings.window
            prev_scope = scope
            length = len(line.text) - line.linked_chars
            if scope == IN_ARTICLE and not is_link_list:
                length = max(length, 1)
            elif link_heavy:
                length = 0
            elif scope < max_scope:
                length = math.ceil(
                    min(_WEIGHT_OUTSIDE_ARTICLE * length, max_outside_length)
                )
            padded_lines += [None] * num_blanks + [line]
            lengths += [0] * num_blanks + [length]
    return padded_lines, lengths


def _is_link_heavy(line: Line) -> bool:
    """Check whether at least two thirds of a line is link text. Article titles are exempt."""
    return 3 * line.linked_chars >= 2 * len(line.text) and not (
        line.is_title and line.standing == IN_ARTICLE
    )
