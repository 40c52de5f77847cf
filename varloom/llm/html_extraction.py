"""Extract a page's main text using composite text density (Sun, Song and Liao, 2011).

An element's *density* is its characters per tag, penalized by the proportion of links. Its
*density sum* is the total density of its children, and is highest for the element that contains
the article's paragraphs. The minimum density on the path from that element up to the body is the
threshold that any other part of the article must meet.

Elements marked up as boilerplate (menus, adverts, comments, etc.) are scored as links, and their
text is never returned.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from varloom.llm.documents import sanitize_text
from varloom.llm.markup import BLOCK_TAGS, Element, Page

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)

CANDIDATE_SCORE_RATIO = 0.7
"""Minimum fraction of the best subtree's density sum needed to keep a subtree of another kind."""

_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dd dt blockquote ul ol dl".split()
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])""", re.I
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main text of each row's full `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Malformed markup is parsed on a best-effort basis, with no
    length or depth limit. Null, empty and boilerplate-only pages produce an empty string. Rows are
    processed independently. An existing `text` column is replaced and other columns pass through.
    Empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py()) for html in html_batch), html_batch.type
        )

    return pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(sanitize_text("html"))
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    is_boilerplate = _flag_boilerplate(page)
    is_content = _flag_content(page.elements, *compute_densities(page, is_boilerplate))
    runs = (
        run
        for run in page.runs
        if is_content[run.element] and not is_boilerplate[run.element]
    )
    blocks = (
        "".join(run.text for run in block)
        for _, block in groupby(runs, lambda r: r.block)
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted by a log factor that penalizes link text and tags."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return (
        chars
        / tags
        * math.log(max(inverse_link_ratio, 1), math.log(max(link_penalty, 1) + math.e))
    )


def compute_densities(
    page: Page, is_boilerplate: list[bool]
) -> tuple[list[float], list[float]]:
    """Return each element's composite density and density sum. Direct text counts as a child."""
    elements = page.elements
    counts_as_link = [False]
    for index, element in enumerate(elements[1:], 1):
        is_link = element.tag == "a" and "href" in element.attributes.lower()
        counts_as_link.append(
            counts_as_link[element.parent] or is_boilerplate[index] or is_link
        )
    direct_chars = _count_direct_chars(page)
    counts = [
        [chars, 0, chars * is_linked, 0]
        for chars, is_linked in zip(direct_chars, counts_as_link)
    ]
    link_ratio = sum(count[2] for count in counts) / max(sum(direct_chars), 1)

    density_sums = [composite_density(*count, link_ratio) for count in counts]
    densities = [0.0] * len(elements)
    for index in range(len(elements) - 1, -1, -1):
        chars, tags, link_chars, link_tags = counts[index]
        densities[index] = composite_density(
            chars, tags, link_chars, link_tags, link_ratio
        )
        if index:
            parent = elements[index].parent
            density_sums[parent] += densities[index]
            subtree_counts = (
                chars,
                tags + 1,
                link_chars,
                link_tags + counts_as_link[index],
            )
            counts[parent] = [a + b for a, b in zip(counts[parent], subtree_counts)]
    return densities, density_sums


def _flag_content(
    elements: list[Element], densities: list[float], density_sums: list[float]
) -> list[bool]:
    """Flag each element that is in a subtree belonging to the article."""
    containers = [
        index
        for index, element in enumerate(elements)
        if element.tag in BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
    ]
    best = max(containers, key=lambda index: (density_sums[index], index))
    path = [best]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    threshold = min(densities[index] for index in path)

    # The densest container may be just one section of an article, with the headline outside it.
    article = next((index for index in path if elements[index].tag == "article"), None)
    content_roots = {best if article is None else article}
    is_dense = [True]
    for index, element in enumerate(elements[1:], 1):
        is_dense.append(is_dense[element.parent] and densities[index] >= threshold)
    for index in set(containers).difference(path):
        is_matching_sibling = elements[index] == elements[best] and _is_named(
            elements[best]
        )
        has_high_score = (
            article is None
            and density_sums[index] >= CANDIDATE_SCORE_RATIO * density_sums[best]
        )
        if is_dense[index] and (is_matching_sibling or has_high_score):
            content_roots.add(index)
    for index, element in enumerate(elements[:best]):
        if element.tag == "h1" and element.parent == elements[best].parent:
            content_roots.add(index)

    is_content = [0 in content_roots]
    for index, element in enumerate(elements[1:], 1):
        is_link_list = element.tag in ("div", "section", "ul") and not densities[index]
        is_content.append(
            index in content_roots or is_content[element.parent] and not is_link_list
        )
    return is_content


def _is_named(element: Element) -> bool:
    return element.tag != "div" or bool(element.attributes.strip())


def _count_direct_chars(page: Page) -> list[int]:
    chars = [0] * len(page.elements)
    for run in page.runs:
        chars[run.element] += len(run.text.strip())
    return chars


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag each element that is marked as boilerplate, directly or through an ancestor.

    Wrappers such as `<div class="has-sidebar">` or a page-wide form are exempt if they contain
    most of the text as well as the page's headline or main element. A header inside an article is
    treated as part of the article.
    """
    elements = page.elements
    chars = _count_direct_chars(page)
    half_page_chars = sum(chars) / 2
    has_h1_or_main = [element.tag in ("h1", "main") for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        chars[elements[index].parent] += chars[index]
        has_h1_or_main[elements[index].parent] |= has_h1_or_main[index]

    is_boilerplate, in_article = [False], [False]
    for index, (tag, attributes, parent) in enumerate(elements[1:], 1):
        in_article.append(in_article[parent] or tag in ("article", "main"))
        labels = {tag} & BOILERPLATE_TAGS
        if attributes:
            words = re.findall(
                "[a-z]+", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).lower()
            )
            labels |= BOILERPLATE_WORDS.intersection(words)
            labels |= {"hidden"} if _HIDDEN_PATTERN.search(attributes) else set()
        is_article_header = labels == {"header"} and in_article[index]
        is_wrapper = (
            has_h1_or_main[index]
            and chars[index] > half_page_chars
            and labels != {"header"}
        )
        is_boilerplate.append(
            is_boilerplate[parent]
            or bool(labels)
            and not is_article_header
            and not is_wrapper
        )
    return is_boilerplate
