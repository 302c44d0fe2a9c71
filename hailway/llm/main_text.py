"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path from the root, and that path has a lot of text and punctuation per node.
Each path in a page is scored on these features. The scores are then smoothed over the tree so that headings and
lists benefit from the surrounding prose, and paths that score close to the maximum are selected as content.
"""

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.llm.frames import text_or_empty
from hailway.llm.html_paths import HEADING_TAGS, PARAGRAPH_TAGS, Block, Page, TagPath
from hailway.llm.tasks import distribute_package

# Tags, and keywords in class names, ids and roles, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_TAGS = ("article", "main")
_ARTICLE_NAMES = frozenset("article entry post story".split())
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

_OUTSIDE_ARTICLE_WEIGHT = 0.02
_AWAY_FROM_TITLE_WEIGHT = 0.1
_MIN_PROSE_SCORE_RATIO = 0.3
_DECAY_PER_LEVEL = 0.4


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace the ``html`` of each page with its main ``text``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with spaces in
    document order. A path is content if its smoothed score is at least ``threshold`` times the page's highest score.

    Null, empty and boilerplate-only pages produce an empty text. Malformed HTML is parsed on a best-effort basis.
    Rows are processed independently, including duplicates. An existing ``text`` column is replaced, and other columns
    pass through, including nulls. Empty input produces empty output.
    """
    distribute_package(pages.sparkSession)
    extract_udf = F.udf(
        lambda html: main_text(html, threshold), "string", useArrow=True
    )
    return pages.withColumn("text", extract_udf(text_or_empty("html"))).drop("html")


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    article_paths = _find_article_paths(page)
    boilerplate_paths = _find_boilerplate_paths(page, article_paths)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if block.path not in boilerplate_paths:
            blocks_by_path[block.path].append(block)
    has_article = any(path in article_paths for path in blocks_by_path)
    scores = {
        path: _score_path(blocks)
        * (_OUTSIDE_ARTICLE_WEIGHT if has_article and path not in article_paths else 1)
        for path, blocks in blocks_by_path.items()
        if not _is_link_list(blocks) or path.tag == "h1" and path in article_paths
    }
    near_title = _find_paths_near_title(page, scores)
    scores = {
        path: score * (1 if path in near_title else _AWAY_FROM_TITLE_WEIGHT)
        for path, score in scores.items()
    }
    smoothed = _smooth_scores(page, scores, article_paths)
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text
        for block in page.blocks
        if block.path in scores and smoothed[block.path] >= min_score
    )


def _score_path(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's text length and punctuation count, each in total and per node."""
    length = sum(len(block.text) - block.link_chars for block in blocks)
    punctuation_count = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        math.prod(
            [
                length,
                length / len(blocks),
                1 + punctuation_count,
                1 + punctuation_count / len(blocks),
            ]
        )
        ** 0.25
    )


def _is_link_list(blocks: list[Block]) -> bool:
    return 4 * sum(block.link_chars for block in blocks) > 3 * sum(
        len(block.text) for block in blocks
    )


def _find_paths_near_title(page: Page, scores: dict[TagPath, float]) -> set[TagPath]:
    """Return the paths in the smallest subtrees containing both a title and prose, or all paths if there is no title.

    This separates an article from equally text-heavy comments and teasers that have no boilerplate markers.
    """
    max_score = max(scores.values(), default=0)
    titles = {path for path in scores if path.tag == "h1"}
    # A single paragraph next to a title may be just a summary.
    prose = {
        path
        for path in scores
        if scores[path]
        >= max_score * (_MIN_PROSE_SCORE_RATIO if path.elements > 1 else 1)
    }
    common_ancestors = _with_ancestors(page, prose - titles) & _with_ancestors(
        page, titles
    )
    subtree_paths = common_ancestors - {path.parent for path in common_ancestors} or {
        page.paths[0]
    }
    for path in page.paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _with_ancestors(page: Page, paths: set[TagPath]) -> set[TagPath]:
    result = set(paths)
    for path in reversed(page.paths[1:]):
        if path in result:
            result.add(path.parent)
    return result


def _smooth_scores(
    page: Page, scores: dict[TagPath, float], article_paths: dict[TagPath, str]
) -> dict[TagPath, float]:
    """Propagate each score throughout the element containing the prose, and with decay to the surrounding elements.

    Scores don't decay within an <article>, since that tag declares that its contents belong together.
    """
    smoothed = defaultdict(float)
    for path, score in scores.items():
        container = (
            path.parent if path.tag in PARAGRAPH_TAGS or path.elements > 1 else path
        )
        smoothed[container] = max(smoothed[container], score)
    for path in reversed(page.paths[1:]):
        decay = 1 if article_paths.get(path.parent) == "article" else _DECAY_PER_LEVEL
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
    for path in page.paths[1:]:
        # A title is usually one level above its article body, so offset one level of decay.
        boost = 1 / _DECAY_PER_LEVEL if path.tag == "h1" else 1
        smoothed[path] = max(smoothed[path], boost * smoothed[path.parent])
    return smoothed


def _find_article_paths(page: Page) -> dict[TagPath, str]:
    """Map each path inside an <article> or <main> to the nearest such tag."""
    article_paths = {}
    for path in page.paths:
        if path.tag in _ARTICLE_TAGS or path.parent in article_paths:
            article_paths[path] = (
                path.tag if path.tag in _ARTICLE_TAGS else article_paths[path.parent]
            )
    return article_paths


def _find_boilerplate_paths(
    page: Page, article_paths: dict[TagPath, str]
) -> set[TagPath]:
    """Return the paths that the markup identifies as boilerplate, regardless of how much prose they contain.

    Markers are ignored on elements that wrap the page's title and most of its text, such as
    <div class="with-sidebar">. Headings in an article's own header are kept as content.
    """
    chars = Counter()
    title_ancestors = _with_ancestors(
        page, {path for path in page.paths if path.tag in ("h1", "main")}
    )
    for block in page.blocks:
        chars[block.path] += len(block.text)
    for path in reversed(page.paths[1:]):
        chars[path.parent] += chars[path]

    boilerplate_paths, article_headers = set(), set()
    for path in page.paths[1:]:
        markers = path.names & _BOILERPLATE_NAMES | {path.tag} & _BOILERPLATE_TAGS
        is_landmark = path.tag in _BOILERPLATE_TAGS and path.tag != "form"
        is_main = path.tag in _ARTICLE_TAGS or 2 * chars[path] > chars[page.paths[0]]
        is_wrapper = is_main and path in title_ancestors and not is_landmark
        in_article = path in article_paths or path.names & _ARTICLE_NAMES
        if path.parent in boilerplate_paths:
            boilerplate_paths.add(path)
        elif (
            markers == {"header"}
            and in_article
            or path.parent in article_headers
            and not markers
        ):
            article_headers.add(path)
        elif markers and not is_wrapper:
            boilerplate_paths.add(path)
    return boilerplate_paths | {
        path for path in article_headers if path.tag not in HEADING_TAGS
    }
