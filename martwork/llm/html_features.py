"""Extract CRF features for a page's blocks from their ancestors, text and position."""

import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from martwork.llm.crf import Chain
from martwork.llm.html_blocks import Block, Element, Page

LABEL_ATTRIBUTE = "data-main-text"
NUM_TRANSITION_TYPES = 4

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer header form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus feedback foot footer gdpr header legal login masthead menu modal nav navbar
    navigation newsletter notice overlay pager pagination popup promo rail recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe tags teaser toolbar topbar trending widget""".split()
)
# Tags and keywords that indicate main content.
_CONTENT_TAGS = frozenset("article main".split())
_CONTENT_WORDS = frozenset("article content entry main post prose story text".split())
# Tags that structure body text.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figcaption".split()
)
_FEATURE_TAGS = _CONTENT_TAGS | {
    "blockquote",
    "ul",
    "ol",
    "dl",
    "table",
    "figure",
    "section",
}
# Phrases typical of site notices, matched against lowercased text.
_NOTICE = re.compile(
    "©|cookie|rights reserved|privacy|subscribe|newsletter|sponsor|advertis"
)
# Headings of sections that follow an article, matched against lowercased text.
_TRAILING_SECTION_HEADING = re.compile(
    r"(\w+ )?(comments?|replies|responses|related \w+|kommentare)\W*\d*\W*"
)

# Class names that describe page state rather than the element itself.
_STATE_CLASS_NAME = re.compile(
    r"\b(?:has|with|no|tag|category)-\S+|\bcomments-(?:open|closed)"
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_NOTICE_CHARS = 300
_SUBHEADINGS = ("h2", "h3", "h4", "h5")
_PROSE_ZONES = ("plain", "content", "heading")


class _Ancestry(NamedTuple):
    """Context derived from an element and its ancestors.

    Elements have the same ``path`` if they and their ancestors have the same tags and classes.
    """

    tags: frozenset[str] = frozenset()
    zone: str = "plain"
    path: int = -1
    label: bool = False


def extract_features(page: Page) -> Chain:
    """Convert a page's blocks to a CRF chain.

    The transition type is the capped number of elements closed between consecutive blocks. A block
    is labelled as main text if its nearest ``LABEL_ATTRIBUTE`` is "1". That attribute never leaks
    into the features.
    """
    ancestry = _compute_ancestries(page)
    zones = _assign_zones(page, ancestry)
    prose_blocks = [
        block
        for block in page.blocks
        if zones[block] in _PROSE_ZONES and _count_prose_chars(block)
    ]
    headings = (block for block in prose_blocks if block.element.tag in ("h1", "h2"))
    headline = min(headings, key=lambda block: block.element.tag, default=None)
    chars_by_path = Counter()
    for block in prose_blocks:
        chars_by_path[ancestry[block.element].path] += _count_prose_chars(block)
    main_path = max(chars_by_path, key=chars_by_path.get, default=None)
    depths = (
        block.element.depth
        for block in prose_blocks
        if ancestry[block.element].path == main_path
    )
    main_depth = next(depths, 0)
    main_container_depths = _compute_relative_depths(
        page, _find_main_container(page, prose_blocks)
    )
    headline_container_depths = _compute_relative_depths(
        page, _find_headline_container(page, prose_blocks, headline)
    )
    has_content = any(zones[block] == "content" for block in prose_blocks)
    features, side = [], "before"
    for block in page.blocks:
        element, zone = block.element, zones[block]
        side = "after" if element in main_container_depths else side
        position = (
            f"core{min(main_container_depths[element], 3)}"
            if element in main_container_depths
            else side
        )
        article_depth = (
            min(headline_container_depths.get(element, -1), 3) if headline else "none"
        )
        on_main_path = ancestry[element].path == main_path
        link_density_bucket = -(-4 * block.link_chars // len(block.text))
        features.append(
            [
                *sorted(ancestry[element].tags),
                f"zone={zone}",
                f"zone={zone}&tag={element.tag}",
                f"zone={zone}&place={position}",
                f"zone={zone}&page_has_content={has_content}",
                f"zone={zone}&headline={block is headline}",
                f"place={position}&story={article_depth}",
                f"on_path={on_main_path}",
                f"on_path={on_main_path}&story={article_depth}",
                f"on_path={on_main_path}&tag={element.tag}",
                f"on_path={on_main_path}&tag={element.tag}&place={position}",
                f"depth={max(-2, min(element.depth - main_depth, 2))}&tag={element.tag}",
                f"links={link_density_bucket}",
                f"links={link_density_bucket}&tag={element.tag}",
                *_extract_text_features(block.text),
            ]
        )
    transitions = [min(block.climb, NUM_TRANSITION_TYPES - 1) for block in page.blocks]
    return Chain(
        features, transitions, [ancestry[block.element].label for block in page.blocks]
    )


def infer_weak_labels(page: Page) -> list[bool] | None:
    """Infer block labels from the markup, or return None if it is ambiguous.

    The page must have one ``article`` of plain paragraphs, with all else marked as boilerplate.
    """
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) != 1:
        return None
    ancestry = _compute_ancestries(page)
    article_depths = _compute_relative_depths(page, articles[0])

    def is_unambiguous(block: Block) -> bool:
        if block.element not in article_depths:
            return ancestry[block.element].zone == "furniture"
        is_paragraph = article_depths[
            block.element
        ] == 0 and 2 * block.link_chars < len(block.text)
        return is_paragraph and ancestry[block.element].zone == "content"

    labels = [block.element in article_depths for block in page.blocks]
    return labels if all(map(is_unambiguous, page.blocks)) else None


def _extract_text_features(text: str) -> list[str]:
    is_notice = (
        len(text) < _MAX_NOTICE_CHARS and _NOTICE.search(text.lower()) is not None
    )
    return [
        f"length={min(len(text).bit_length() // 2, 5)}",
        f"sentence={text[-1] in '.!?。'}",
        f"notice={is_notice}",
    ]


def _compute_ancestries(page: Page) -> dict[Element, _Ancestry]:
    """Propagate tag and attribute hints from each element to its descendants.

    An element containing the top heading and most of the prose, or the whole page, is treated as a
    wrapper regardless of its name. A header inside the content belongs to the article, not the site.
    """
    prose_chars = _sum_subtrees(
        page, [(block.element, _count_prose_chars(block)) for block in page.blocks]
    )
    n_blocks = _sum_subtrees(page, [(block.element, 1) for block in page.blocks])
    n_main_markers = _sum_subtrees(
        page, [(node, 1) for node in page.elements if node.tag in ("h1", "main")]
    )
    root, *descendants = page.elements
    ancestry, path_ids = {root: _Ancestry()}, {}
    for element in descendants:
        inherited = ancestry[element.parent]
        hint, classes, label = _parse_element_hints(element.tag, element.attributes)
        contains_article = (
            n_main_markers[element] and 2 * prose_chars[element] > prose_chars[root]
        )
        if hint != "content" and (
            contains_article or n_blocks[element] == n_blocks[root] > 3
        ):
            hint = None
        if hint == "header":
            hint = (
                "heading" if inherited.zone in ("content", "heading") else "furniture"
            )
        ancestry[element] = _Ancestry(
            (
                inherited.tags | {f"in={element.tag}"}
                if element.tag in _FEATURE_TAGS
                else inherited.tags
            ),
            inherited.zone if inherited.zone == "furniture" or not hint else hint,
            path_ids.setdefault((inherited.path, element.tag, classes), len(path_ids)),
            inherited.label if label is None else label,
        )
    return ancestry


@lru_cache(maxsize=1024)
def _parse_element_hints(tag: str, written: str) -> tuple[str | None, str, bool | None]:
    """Return the zone hint, classes and optional label for a tag and its raw attribute string."""
    attributes = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(written)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_STATE_CLASS_NAME.sub("", names))
    }
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    style = attributes.get("style", "").replace(" ", "").lower()
    if tag in ("html", "body"):
        hint = None
    elif (
        "hidden" in attributes
        or "display:none" in style
        or boilerplate_markers - {"header"}
    ):
        hint = "furniture"
    elif boilerplate_markers:
        hint = "heading" if words & _CONTENT_WORDS - {"main"} else "header"
    else:
        hint = "content" if tag in _CONTENT_TAGS or words & _CONTENT_WORDS else None
    label = (
        attributes[LABEL_ATTRIBUTE] == "1" if LABEL_ATTRIBUTE in attributes else None
    )
    return hint, attributes.get("class", ""), label


def _assign_zones(page: Page, ancestry: dict[Element, _Ancestry]) -> dict[Block, str]:
    """Assign each block a zone, detecting unmarked comments by their heading or repeated records."""
    zones = {}
    appendix_depth = None
    records = _find_record_elements(page)
    for previous, block in zip([None, *page.blocks], page.blocks, strict=False):
        element = block.element
        zone = ancestry[block.element].zone
        if (
            appendix_depth is not None
            and previous.element.depth - block.climb < appendix_depth
        ):
            appendix_depth = None
        if element.tag in _SUBHEADINGS and _TRAILING_SECTION_HEADING.fullmatch(
            block.text.lower(), 0, 40
        ):
            appendix_depth = element.depth - 1
        if zone != "furniture" and (appendix_depth is not None or element in records):
            zone = "appendix"
        zones[block] = zone
    return zones


def _find_record_elements(page: Page) -> set[Element]:
    """Find sibling containers that start with a short line (e.g. a byline), and their children."""
    first_blocks, block_counts = {}, Counter()
    for block in page.blocks:
        for container in filter(None, (block.element, block.element.parent)):
            first_blocks.setdefault(container, block)
            block_counts[container] += 1
    candidates = [
        container
        for container, first_block in first_blocks.items()
        if 1 < block_counts[container] < 5
        and len(first_block.text) < 40
        and first_block.element.tag in ("div", "li")
    ]
    counts_by_parent = Counter(container.parent for container in candidates)
    records = {
        container for container in candidates if counts_by_parent[container.parent] > 2
    }
    return {
        element
        for element in page.elements
        if element in records or element.parent in records
    }


def _find_main_container(page: Page, prose_blocks: list[Block]) -> Element | None:
    """Find the container with the most prose, counting its child containers at half weight."""
    containers = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in _TEXT_TAGS else element
        )
    scores = Counter()
    for block in prose_blocks:
        container = containers[block.element]
        scores[container] += _count_prose_chars(block)
        scores[container.parent or container] += _count_prose_chars(block) / 2
    return max(scores, key=scores.get, default=None)


def _find_headline_container(
    page: Page, prose_blocks: list[Block], headline: Block | None
) -> Element | None:
    """Find the innermost element containing the headline and at least one other prose block."""
    if not headline:
        return None
    n_blocks = _sum_subtrees(page, [(block.element, 1) for block in prose_blocks])
    element = headline.element
    while element.parent and n_blocks[element] < 2:
        element = element.parent
    return element


def _compute_relative_depths(page: Page, root: Element | None) -> dict[Element, int]:
    """Map ``root`` and its descendants to their depth below it, counting only containers."""
    depths = {root: 0} if root else {}
    for element in page.elements:
        if element.parent in depths:
            depths[element] = depths[element.parent] + (element.tag not in _TEXT_TAGS)
    return depths


def _sum_subtrees(
    page: Page, element_values: list[tuple[Element, int]]
) -> dict[Element, int]:
    totals = dict.fromkeys(page.elements, 0)
    for element, value in element_values:
        totals[element] += value
    for element in page.elements[:0:-1]:
        totals[element.parent] += totals[element]
    return totals


def _count_prose_chars(block: Block) -> int:
    return (
        len(block.text) - block.link_chars
        if 4 * block.link_chars < 3 * len(block.text)
        else 0
    )
