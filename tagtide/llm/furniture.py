"""Classify HTML elements as boilerplate or content based on their markup."""

import re
from collections import Counter

from tagtide.llm.html_tree import Element, Page

# Tags, ARIA roles, and class or id words (whole or compound) that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads alert aside comment commentlist consent copyright discussion foot gdpr header masthead "
    "modal navbar navigation newsletter notice notification pager pagination popup related replies "
    "reply share sharing side signup social subscribe toolbar topbar widget widgets".split()
)
BOILERPLATE_PREFIXES = ("adsby", "advert", "breadcrumb", "cookie", "promo", "sponsor")
BOILERPLATE_SUFFIXES = ("banner", "comments", "footer", "menu", "nav", "sidebar")
# Class or id words that indicate article content.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Class names that describe an element's layout or subject, not its role, such as "has-sidebar".
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate, along with their descendants.

    A header inside the article is treated as its headline and kept. Marked elements that wrap the
    article, such as a form around the whole page, are also exempt. A wrapper either contains the
    main element or has at least two of: most of the page's text, a headline, and a content marker.
    """
    char_counts = Counter()
    contains_main = set()
    contains_headline = set()
    for block in page.blocks:
        char_counts[block.owner] += sum(len(text) for _, text in block.pieces)
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts.get(element, 0)
        if element.tag == "main" or element in contains_main:
            contains_main.update((element, element.parent))
        if element.tag == "h1" or element in contains_headline:
            contains_headline.add(element.parent)

    def wraps_article(element: Element) -> bool:
        has_most_text = 2 * char_counts[element] > char_counts[page.elements[0]]
        n_signals = (
            has_most_text + (element in contains_headline) + has_content_marker(element)
        )
        is_generic = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        return element in contains_main or (is_generic and n_signals >= 2)

    boilerplate, article_elements = set(), set()
    for element in page.elements:
        if element.parent in article_elements or element.tag in ("article", "main"):
            article_elements.add(element)
        if element.parent in boilerplate or (
            _has_boilerplate_marker(element, element in article_elements)
            and not wraps_article(element)
        ):
            boilerplate.add(element)
    return boilerplate


def has_content_marker(element: Element) -> bool:
    attributes = parse_attributes(element)
    return "main" in (element.tag, attributes.get("role")) or any(
        words & CONTENT_WORDS and not any(map(_is_boilerplate_word, words))
        for words in _tokenize_class_and_id(attributes)
    )


def parse_attributes(element: Element) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(element.attributes)
    }


def _has_boilerplate_marker(element: Element, in_article: bool) -> bool:
    markers = BOILERPLATE_TAGS & {element.tag}
    if element.attributes:
        attributes = parse_attributes(element)
        # Classes and ids on headings and highlighted code describe their text, not their role.
        if element.tag not in _HEADING_TAGS and element.parent.tag not in (
            "code",
            "pre",
        ):
            markers |= set(
                filter(
                    _is_boilerplate_word,
                    set().union(*_tokenize_class_and_id(attributes)),
                )
            )
        if (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in BOILERPLATE_ROLES
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            return True
    return bool(markers - {"header"} if in_article else markers)


def _is_boilerplate_word(word: str) -> bool:
    has_boilerplate_affix = word.startswith(BOILERPLATE_PREFIXES) or word.endswith(
        BOILERPLATE_SUFFIXES
    )
    return has_boilerplate_affix or word in BOILERPLATE_WORDS


def _tokenize_class_and_id(attributes: dict[str, str]) -> list[set[str]]:
    """Split each class name and the id into a set of lowercase words."""
    names = _MODIFIER_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return [
        {word.lower() for word in _WORD_PATTERN.findall(name)} for name in names.split()
    ]
