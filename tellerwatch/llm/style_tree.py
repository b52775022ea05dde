"""Per-page operations on a site style tree: feature extraction and boilerplate removal.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). Elements with the
same path of tags and names map to one node, keyed by the hash of that path.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tellerwatch.llm.dom import CONTAINERS, HEADINGS, Page

# Tags, and keywords in a class, id or role, that mark a subtree as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer hidden masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Captures the words of a name, skipping modifiers like `has-sidebar` that describe the surrounding layout.
_NAME_WORD_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S+|([a-z]+)")
_HEADING_WORD_PATTERN = re.compile(r"[^\W\d]+")
_DIGITS = b"0123456789"
# Content that may appear in its own wrapper at the end of an article.
_SUPPORTING_CONTENT_TAGS = frozenset("blockquote caption figcaption pre td th".split())

# Each additional style scales the weight of a node's children by this factor, shifting it to its own presentation.
_ATTENUATION = 0.9
# Importance floor for text repeated on every page, so that a site of duplicate pages still yields an article.
MIN_IMPORTANCE = 0.02
# A sibling of the highest-weight container is included in the article if it has at least this fraction of its weight.
_MIN_SIBLING_WEIGHT_RATIO = 0.5


class Node(NamedTuple):
    """Node statistics aggregated over a site's pages. Importances range from 0 (all identical) to 1 (all distinct).

    `main_importance` is the importance of the main text in the layouts that contain the node.
    """

    styles: int
    presentation: float
    content: float
    chars_per_page: float
    main_importance: float = 1.0

    @property
    def weight(self) -> float:
        return self.chars_per_page * max(self.content, MIN_IMPORTANCE)


def _hash(data: bytes, seed: int = 0) -> int:
    return xxh3_64_intdigest(data, seed) >> 1


def node_keys(page: Page, site: int) -> list[int]:
    """Return each element's node key. Unnamed layout elements are keyed by position among unnamed same-tag siblings."""
    keys, sibling_counts = [site], Counter()
    for parent, tag, names in zip(page.parents[1:], page.tags[1:], page.names[1:]):
        if not names and tag in ("div", "td"):
            sibling_counts[parent, tag] += 1
            names = str(sibling_counts[parent, tag])
        keys.append(_hash(f"{tag} {names}".encode(), keys[parent]))
    return keys


def boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the elements in subtrees marked up as boilerplate, such as menus, ads and comments.

    Entropy cannot detect these when they vary between pages. A form tag or boilerplate keyword is ignored if the
    element is a layout wrapper: one that contains the main element, or the headline and most of the text.
    """
    chars = [0] * len(page.tags)
    has_main = set()
    has_headline = set()
    for holder, plain_chars in zip(page.holders, page.plain_chars):
        chars[holder] += plain_chars
    for element in range(len(page.tags) - 1, 0, -1):
        parent = page.parents[element]
        chars[parent] += chars[element]
        for ancestors, tag in ((has_main, "main"), (has_headline, "h1")):
            if page.tags[element] == tag or element in ancestors:
                ancestors.update((element, parent))

    mask, in_article = [False], [False]
    for element in range(1, len(page.tags)):
        parent = page.parents[element]
        tag = page.tags[element]
        words = _NAME_WORD_PATTERN.findall(page.names[element])
        is_wrapper = element in has_main or (
            element in has_headline and 2 * chars[element] > chars[0]
        )
        is_header = (
            tag == "header" or words in (["header"], ["site", "header"])
        ) and not in_article[parent]
        is_candidate = tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
        mask.append(
            mask[parent]
            or tag in _BOILERPLATE_TAGS
            or is_header
            or (is_candidate and not is_wrapper)
        )
        in_article.append(in_article[parent] or tag in ("article", "main"))
    return mask


def features(
    page: Page, keys: list[int], is_boilerplate: list[bool]
) -> list[tuple[int, bool, int, int]]:
    """Return the page's distinct (node key, is style, feature hash, character count) tuples.

    A node's style is the sequence of its children. Its content features are its text blocks with digits removed,
    so dates and counters do not look like new content. Character counts exclude links and boilerplate.
    """
    children = {key: [] for key in keys}
    block_chars = Counter()
    for parent, tag, names in zip(page.parents[1:], page.tags[1:], page.names[1:]):
        children[keys[parent]].append(f"{tag} {names}")
    for holder, text, plain_chars in zip(page.holders, page.texts, page.plain_chars):
        block_chars[keys[holder], _hash(text.encode().translate(None, _DIGITS))] += (
            0 if is_boilerplate[holder] else plain_chars
        )
    styles = [
        (key, True, _hash("\n".join(style).encode()), 0)
        for key, style in children.items()
    ]
    return styles + [
        (key, False, feature, chars)
        for (key, feature), chars in block_chars.items()
        if chars
    ]


def _important_branches(
    page: Page, nodes: list[Node], thresholds: list[float]
) -> list[bool]:
    """Flag elements whose subtree has a content or composite importance meeting its threshold. The rest are noise."""
    importances = defaultdict(list)
    is_important = [False] * len(nodes)
    for holder in set(page.holders):
        importances[holder].append(nodes[holder].content)
        is_important[holder] = nodes[holder].content >= thresholds[holder]
    for element in range(len(nodes) - 1, 0, -1):
        if scores := importances.get(element):
            parent = page.parents[element]
            child_weight = _ATTENUATION ** nodes[element].styles
            composite = (1 - child_weight) * nodes[
                element
            ].presentation + child_weight * sum(scores) / len(scores)
            is_important[element] |= composite >= thresholds[element]
            is_important[parent] |= is_important[element]
            importances[parent].append(composite)
    return is_important


def _containers(page: Page) -> list[int]:
    """Return each element's layout container. Unnamed leaf cells, leaf divs and subsections inherit their parent's."""
    containers, parents = [0], set(page.parents)
    for element in range(1, len(page.tags)):
        tag = page.tags[element]
        enclosing = containers[page.parents[element]]
        is_flow = (
            enclosing > 0
            if tag == "section"
            else tag in ("div", "td", "th") and element not in parents
        )
        containers.append(
            element
            if tag in CONTAINERS and (page.names[element] or not is_flow)
            else enclosing
        )
    return containers


def _find_main_containers(
    page: Page, keys: list[int], weights: Mapping[int, float]
) -> set[int]:
    """Return the elements of the highest-weight container node (first on a tie) and of siblings of similar weight."""
    top_key = max(weights, key=weights.get)
    parent = page.parents[keys.index(top_key)]
    siblings = {
        key
        for key, element_parent in zip(keys, page.parents)
        if element_parent == parent
    }
    main_keys = {
        key
        for key in siblings & weights.keys()
        if weights[key] >= _MIN_SIBLING_WEIGHT_RATIO * weights[top_key]
    }
    return {element for element, key in enumerate(keys) if key in main_keys}


def _subtree_mask(page: Page, roots: set[int]) -> list[bool]:
    """Return a mask of `roots` and their descendants."""
    mask = [0 in roots]
    for element in range(1, len(page.tags)):
        mask.append(element in roots or mask[page.parents[element]])
    return mask


def _enclosing_articles(page: Page, elements: set[int]) -> set[int]:
    nearest_article = [None]
    for element in range(1, len(page.tags)):
        nearest_article.append(
            element
            if page.tags[element] == "article"
            else nearest_article[page.parents[element]]
        )
    return {nearest_article[element] for element in elements} - {None}


def _importance_thresholds(
    page: Page, nodes: list[Node], holders: list[int], threshold: float
) -> list[float]:
    """Return each element's importance threshold, relaxed inside <article> or <main> if no holder meets its own."""
    thresholds = [threshold * node.main_importance for node in nodes]
    if any(nodes[holder].content >= thresholds[holder] for holder in holders):
        return thresholds
    for scope_tag in ("article", "main"):
        in_scope = _subtree_mask(
            page, {element for element, tag in enumerate(page.tags) if tag == scope_tag}
        )
        # <main> may also wrap the site template, so ignore any text in it that is repeated on every page.
        text_nodes = [
            nodes[i]
            for i in holders
            if in_scope[i] and (scope_tag == "article" or nodes[i].content)
        ]
        if text_nodes:
            fallback = threshold * max(text_nodes, key=lambda node: node.weight).content
            return [
                min(cutoff, fallback) if is_inside else cutoff
                for cutoff, is_inside in zip(thresholds, in_scope)
            ]
    return thresholds


def _with_headline(page: Page, candidates: list[int], selected: list[int]) -> list[int]:
    """If `selected` has no headline, prepend the `candidates` starting at the nearest preceding headline."""
    headlines = {
        block for block in candidates if page.tags[page.holders[block]] == "h1"
    }
    if headlines.intersection(selected):
        return selected
    start = max(
        (block for block in headlines if block < selected[0]), default=selected[0]
    )
    return [block for block in candidates if start <= block < selected[0]] + selected


def _filter_headed_sections(
    page: Page,
    containers: list[int],
    roots: set[int],
    blocks: list[int],
    is_informative: list[bool],
) -> list[int]:
    """Return the `blocks` under `roots` whose section starts with a heading and contains informative text.

    A section is a wrapper directly under a root, or a root's body text up to its next heading. A heading is grouped
    with the content after it. Sections with a boilerplate heading, such as "3 comments", are excluded.
    """
    wrappers = [0 if 0 in roots else None]
    for element in range(1, len(page.tags)):
        outer = wrappers[page.parents[element]]
        wrappers.append(
            element
            if element in roots or (outer in roots and containers[element] == element)
            else outer
        )

    def is_heading(block: int) -> bool:
        return page.tags[page.holders[block]] in HEADINGS

    def is_same_section(prev_block: int, block: int) -> bool:
        wrapper = wrappers[page.holders[block]]
        if wrapper != wrappers[page.holders[prev_block]]:
            return is_heading(prev_block) and (
                is_informative[prev_block] or block == prev_block + 1
            )
        return is_heading(prev_block) or not (wrapper in roots and is_heading(block))

    def is_boilerplate_heading(block: int) -> bool:
        matches = [
            word in _BOILERPLATE_WORDS
            for word in _HEADING_WORD_PATTERN.findall(page.texts[block].lower())
        ]
        return any(matches) and (all(matches) or not is_informative[block])

    sections = []
    for block in blocks:
        if wrappers[page.holders[block]] is not None:
            if not (sections and is_same_section(sections[-1][-1], block)):
                sections.append([])
            sections[-1].append(block)
    candidates = (
        section
        for section in sections
        if is_heading(section[0]) and not is_boilerplate_heading(section[0])
    )
    return [
        block
        for section in candidates
        if any(is_informative[i] for i in section)
        for block in section
    ]


def main_blocks(
    page: Page,
    keys: list[int],
    is_boilerplate: list[bool],
    tree: Mapping[int, Node],
    threshold: float,
) -> list[str]:
    """Extract the article's text blocks, dropping boilerplate and subtrees below their importance threshold.

    A node's importance threshold is `threshold` times its `main_importance`.

    The article is the remaining container with the most important text across the site, from its headline to its
    last paragraph, or the whole enclosing <article>. Its own plain paragraphs are always kept, even if repeated on
    other pages. Without an <article>, important sections in or next to the container that start with a heading are
    also included, regardless of length, unless they precede the headline.
    """
    nodes = [tree[key] for key in keys]
    containers = _containers(page)
    holders = list(
        {
            keys[holder]: holder
            for holder in page.holders
            if not is_boilerplate[holder]
        }.values()
    )
    thresholds = _importance_thresholds(page, nodes, holders, threshold)
    weights = Counter()
    for holder in holders:
        if nodes[holder].content >= thresholds[holder]:
            weights[keys[containers[holder]]] += nodes[holder].weight
    if not weights:
        return []

    main_containers = _find_main_containers(page, keys, weights)
    articles = _enclosing_articles(page, main_containers)
    in_content = _subtree_mask(page, main_containers | articles)
    in_article = _subtree_mask(page, articles)
    is_important = _important_branches(page, nodes, thresholds)

    def filter_blocks(
        in_scope: list[bool], exempt_tags: frozenset[str] = frozenset()
    ) -> list[int]:
        def is_noise(element: int) -> bool:
            tag = page.tags[element]
            is_body_text = tag in exempt_tags or (
                not page.names[element] and tag not in ("div", "section")
            )
            return is_boilerplate[element] or not (
                is_important[element] or (in_scope[element] and is_body_text)
            )

        is_removed = _subtree_mask(page, set(filter(is_noise, range(1, len(keys)))))
        return [
            block for block, holder in enumerate(page.holders) if not is_removed[holder]
        ]

    candidates = filter_blocks(in_content)
    body = [
        block
        for block in candidates
        if containers[page.holders[block]] in main_containers
    ]

    def is_article_block(block: int) -> bool:
        holder = page.holders[block]
        return in_article[holder] or (
            in_content[holder]
            and (
                body[0] <= block <= body[-1]
                or page.tags[holder] in _SUPPORTING_CONTENT_TAGS
            )
        )

    selected = _with_headline(
        page, candidates, list(filter(is_article_block, candidates))
    )
    if not articles:
        roots = main_containers | {
            page.parents[element]
            for element in main_containers
            if page.tags[element] != "main"
        }
        start = next(
            (block for block in selected if page.tags[page.holders[block]] == "h1"), 0
        )
        blocks = [
            block
            for block in filter_blocks(_subtree_mask(page, roots), exempt_tags=HEADINGS)
            if block >= start
        ]
        meets_threshold = [
            node.content >= cutoff for node, cutoff in zip(nodes, thresholds)
        ]
        is_informative = [
            chars > 0 and meets_threshold[holder]
            for holder, chars in zip(page.holders, page.plain_chars)
        ]
        section_blocks = _filter_headed_sections(
            page, containers, roots, blocks, is_informative
        )
        extra_blocks = (
            block
            for block in section_blocks
            if not (in_content[page.holders[block]] and body[0] <= block <= body[-1])
        )
        selected = sorted({*selected, *extra_blocks})
    return [page.texts[block] for block in selected]
