"""Extract the main text of web pages using line-block text density.

Once markup is stripped, an article is a dense run of lines, while menus and other boilerplate leave short or blank ones.
Line lengths are summed over a sliding window across the page. A run starts where the sum reaches the upper threshold
(``surge``) and ends where it drops to the lower threshold (``dive``). The text of the main run is kept.

Layout hints only adjust the sums, so enough text can outweigh them. Container boundaries add blank lines. The headline
and semantic content (the page's article or main element) get extra weight. A *zone*, an element whose tag or attributes
suggest boilerplate, is down-weighted and summed separately, so it neither joins nor ends the surrounding run.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedyard.llm.frames import make_text_udf
from feedyard.llm.html_lines import Container, Line, extract_title_and_lines

WINDOW_LINES = 3

# A run starts at a window with about a sentence of text, and ends before a window with at most about a word.
RUN_START_CHARS = 80
RUN_END_CHARS = 8

# Minimum effective line length, so that a table of single digits does not end a run.
MIN_LINE_CHARS = 3

# Number of blank lines inserted when entering or leaving a container.
BOUNDARY_GAP_LINES = 2

# Length bonus for the headline and the first line of semantic content, since an article may start with short lines.
OPENING_CHARS = 80

# Per-character weights for the page's main element or primary article, and for boilerplate zones.
SEMANTIC_CONTENT_WEIGHT = 4
BOILERPLATE_WEIGHT = 1 / 8

# Score multiplier for the run containing the headline, so that a short article outranks its comments.
HEADLINE_WEIGHT = 8

_HEADING_TAGS = ("h1", "h2")


def extract_main_text(
    pages_df: DataFrame,
    window: int = WINDOW_LINES,
    surge: int = RUN_START_CHARS,
    dive: int = RUN_END_CHARS,
) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``: its blocks in document order, joined by single spaces.

    - Null and empty pages, and pages with only a little boilerplate, produce empty text.
    - There is no limit on page length or nesting depth, and malformed markup is parsed on a best-effort basis.
    - Rows are processed independently, with no shuffle. Duplicate rows get identical results; empty input gives empty output.
    - Other columns pass through, except that an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page, window, surge, dive)
                for page in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", make_text_udf(pages_df.sparkSession, extract_batch, "string")("html")
    )


def extract_page_text(
    page: str,
    window: int = WINDOW_LINES,
    surge: int = RUN_START_CHARS,
    dive: int = RUN_END_CHARS,
) -> str:
    """Return the text spanning the main run and its continuation runs, from the first start to the last end.

    The main run is the one with the highest score; ties go to the first. Both thresholds adapt to the page: if its
    longest non-boilerplate line is shorter than ``surge``, they are scaled down proportionally.
    """
    title, lines = extract_title_and_lines(page)
    if not lines:
        return ""
    layout = _PageLayout(title, lines, surge)
    positions = layout.rows(window)
    weights = layout.weights()
    is_content = layout.zones == 0
    boosted_weights = weights + OPENING_CHARS * layout.is_headline
    runs = []
    for indices in filter(len, np.split(np.arange(len(lines)), [is_content.sum()])):
        threshold = (
            min(surge, boosted_weights[indices].max())
            if is_content[indices[0]]
            else surge
        )
        run_slices = find_dense_runs(
            positions[indices],
            boosted_weights[indices],
            window,
            threshold,
            dive * threshold / max(surge, 1),
        )
        runs += [indices[run] for run in run_slices]
    if not runs:
        return ""

    def score_run(run: np.ndarray) -> float:
        return weights[run].sum() * (
            HEADLINE_WEIGHT if len(run) > 1 and layout.is_headline[run].any() else 1
        )

    selected_runs = layout.continuing(max(runs, key=score_run), runs)
    return " ".join(
        line.text
        for line in layout.lines[selected_runs[0][0] : selected_runs[-1][-1] + 1]
    )


def find_dense_runs(
    positions: np.ndarray, weights: np.ndarray, window: int, surge: float, dive: float
) -> list[slice]:
    """Return a slice of lines per run, from a window whose sum reaches ``surge`` to the last before it drops to ``dive``.

    ``positions`` holds the 1-based line positions in ascending order. Gaps between them represent blank lines.
    """
    window_sums = np.convolve(
        np.bincount(positions, weights, positions[-1] + 2), np.ones(window)
    )
    is_dense = window_sums >= max(surge, 1)
    threshold_hits = np.flatnonzero(is_dense | (window_sums <= dive))
    edges = threshold_hits[np.diff(is_dense[threshold_hits], prepend=False)]
    starts = np.searchsorted(positions, edges[::2] - window + 1)
    stops = np.searchsorted(positions, edges[1::2])
    return list(map(slice, starts, stops))


class _PageLayout:
    """Layout hints for a page. ``lines`` is sorted by zone, with non-boilerplate lines (zone 0) first."""

    def __init__(self, title: str, lines: Sequence[Line], sentence_chars: int):
        lengths, zones = np.array(
            [(len(line.text), line.place.zone) for line in lines]
        ).T
        is_headline = _flag_headline(title, lines, np.bincount(zones, lengths).argmax())
        is_semantic = _flag_semantic_content(lines, is_headline, zones)
        zones[
            np.isin(
                zones,
                _find_wrapper_zones(
                    zones, lengths, is_headline, is_semantic, sentence_chars
                ),
            )
        ] = 0

        order = np.argsort(zones, kind="stable")
        self.lines = [lines[i] for i in order]
        self.zones = zones[order]
        self.is_headline = is_headline[order]
        self._lengths = lengths[order]
        self._is_marked = (is_semantic & (zones == 0))[order]
        self._line_counts = Counter(line.place.container for line in lines)
        self._containers = _collapse_paragraph_containers(
            self.lines, self._line_counts, sentence_chars
        )

    def rows(self, window: int) -> np.ndarray:
        """Return each line's position, with gaps for link lines and container boundaries. No window spans two zones."""
        boundaries = [
            0,
            *(
                _count_container_boundaries(*pair)
                for pair in pairwise(self._containers)
            ),
        ] + _flag_changes(self._is_marked)
        gaps = (
            [line.blanks for line in self.lines]
            + BOUNDARY_GAP_LINES * boundaries
            + window * _flag_changes(self.zones)
        )
        return np.cumsum(1 + gaps)

    def weights(self) -> np.ndarray:
        lengths = np.maximum(self._lengths, MIN_LINE_CHARS)
        opening_bonus = OPENING_CHARS * (self._is_marked.cumsum() == 1)
        weighted_lengths = [
            SEMANTIC_CONTENT_WEIGHT * (lengths + opening_bonus),
            BOILERPLATE_WEIGHT * lengths,
        ]
        return np.select([self._is_marked, self.zones > 0], weighted_lengths, lengths)

    def continuing(
        self, main_run: np.ndarray, runs: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Return the runs in the main run's zone that share a container with it or lie in a continuation container.

        Containers with the same path continue each other if they are sections, single paragraphs, or children of the
        headline's container. A container holding a whole article is not continued by the next, which may hold comments.
        """
        headline_ids = {
            self._containers[i].number for i in np.flatnonzero(self.is_headline)
        } - {0}
        main_containers = {self._containers[i] for i in main_run}
        fragments = [
            c
            for c in main_containers
            if c.tag == "section"
            or self._line_counts[c] == 1
            or c.parent in headline_ids
        ]
        paths = {
            c.path
            for c in fragments
            if c.tag == "section" or c.number not in headline_ids
        }

        def is_continuation(run: np.ndarray) -> bool:
            return any(
                self._containers[i] in main_containers
                or self._containers[i].path in paths
                for i in run
            )

        return [
            run
            for run in runs
            if self.zones[run[0]] == self.zones[main_run[0]] and is_continuation(run)
        ]


def _flag_changes(values: np.ndarray) -> np.ndarray:
    return np.append(0, values[1:] != values[:-1])


def _count_container_boundaries(left: Container, right: Container) -> int:
    """Return 0 for the same container, 1 for a parent and its child, and 2 otherwise."""
    if left.number == right.number:
        return 0
    return 1 if left.number == right.parent or left.parent == right.number else 2


def _flag_headline(title: str, lines: Sequence[Line], largest_zone: int) -> np.ndarray:
    """Flag the heading that matches the page title, falling back to the page's only ``h1`` unless it is boilerplate."""
    headings = sorted(
        (ctx.block, ctx.zone, i)
        for i, (_, ctx, _) in enumerate(lines)
        if ctx.block in _HEADING_TAGS
    )
    title_matches = [
        i
        for *_, i in headings
        if 2 * len(lines[i].text) > len(title) and lines[i].text in title
    ]
    h1_headings = [
        (zone, i) for block, zone, i in headings if block == _HEADING_TAGS[0]
    ]
    sole_h1 = [
        i
        for zone, i in h1_headings
        if len(h1_headings) == 1 and zone in (0, largest_zone)
    ]
    return np.arange(len(lines)) == [*title_matches, *sole_h1, -1][0]


def _flag_semantic_content(
    lines: Sequence[Line], is_headline: np.ndarray, zones: np.ndarray
) -> np.ndarray:
    """Flag the lines of the page's primary article, falling back to its main element.

    The primary article is the one containing the headline, else the only one outside boilerplate, else the only one.
    """
    in_main = np.array([line.place.in_main for line in lines])
    articles = np.array([line.place.article for line in lines]) * (
        in_main | ~in_main.any()
    )
    for candidates in (
        articles[is_headline],
        articles[zones == 0],
        articles[~is_headline.any() | (zones == 0)],
    ):
        if len(article_ids := set(candidates.tolist()) - {0}) == 1:
            return articles == article_ids.pop()
    return in_main


def _find_wrapper_zones(
    zones: np.ndarray,
    lengths: np.ndarray,
    is_headline: np.ndarray,
    is_semantic: np.ndarray,
    sentence_chars: int,
) -> list[int]:
    """Return the zones misclassified as boilerplate, such as a form wrapping the whole page.

    A zone qualifies if it contains the headline or the semantic content. Without semantic content, it also qualifies
    if it holds most of the non-headline text and there is less than a sentence of such text outside boilerplate.
    """
    if is_semantic.any():
        return [*zones[is_headline], zones[is_semantic].min()]
    zone_sizes = np.bincount(zones, lengths * ~is_headline)
    return [
        *zones[is_headline],
        *np.flatnonzero(
            (2 * zone_sizes > zone_sizes.sum()) & (zone_sizes[0] < sentence_chars)
        ),
    ]


def _collapse_paragraph_containers(
    lines: Sequence[Line], line_counts: Counter, sentence_chars: int
) -> list[Container]:
    """Return each line's container, collapsing single-line table cells and sibling paragraph wrappers into their parent."""
    containers = [line.place.container for line in lines]
    multiline_keys = {(c.parent, c.path) for c in containers if line_counts[c] > 1}
    long_line_counts = Counter(
        (c.parent, c.path)
        for c, line in zip(containers, lines, strict=True)
        if len(line.text) >= sentence_chars
    )
    paragraph_keys = {
        key for key, count in long_line_counts.items() if count > 1 and key[0]
    } - multiline_keys
    by_number = {c.number: c for c in containers}

    def resolve_container(container: Container) -> Container:
        should_collapse = line_counts[container] == 1 and (
            container.tag == "td"
            or (container.parent, container.path) in paragraph_keys
        )
        return (
            by_number.get(
                container.parent,
                Container(container.parent, parent=-1, path=-container.parent),
            )
            if should_collapse
            else container
        )

    return list(map(resolve_container, containers))
