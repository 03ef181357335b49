"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weights. A container's score is discounted by its link density, the fraction of its text
inside links. The top-scoring container is kept, along with siblings that continue the same article.
"""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.furniture import parse_attributes, find_boilerplate, has_content_marker
from tagtide.llm.html_tree import (
    CONTAINER_TAGS,
    PARAGRAPH_TAGS,
    TEXT_GROUP_TAGS,
    Element,
    Page,
)

# Fraction of a paragraph's score propagated to its parent, its grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Paragraphs shorter than this have their score scaled down.
FULL_PARAGRAPH_CHARS = 25
# Score multipliers for an article tag, a headline, and a content marker.
ARTICLE_WEIGHT = 3
HEADLINE_WEIGHT = 3
NAME_WEIGHT = 1.5
# Thresholds for including a sibling in the article: a fraction of the top container's score, and a
# minimum absolute score if its tag or class differs from that container's.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
# Lists and containers with a link density above this are treated as menus.
MENU_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. It is empty for null or empty HTML and for
    boilerplate-only pages. Pages are parsed in full, however long or malformed. Score ties go to
    the first container. Rows are processed independently, so there is no shuffle, duplicates and
    null ids pass through, and empty input returns no rows. Extra columns are ignored, regardless of
    their names.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py() or "") for page in html], pa.string()
        )

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str) -> str:
    page = Page(html)
    scores = _ContentScores(page, find_boilerplate(page))
    if not scores.paragraphs:
        return ""
    article_elements = scores.article_parts()
    for element in page.elements:
        if element.parent in article_elements and not scores.is_menu(element):
            article_elements.add(element)
    return "\n".join(
        text for owner, text in scores.paragraphs if owner in article_elements
    )


class _ContentScores:
    """Collects non-boilerplate paragraphs and scores the elements that contain them."""

    def __init__(self, page: Page, boilerplate: set[Element]):
        self.paragraphs: list[tuple[Element, str]] = []
        self._received = Counter()
        self._chars = Counter()
        self._linked = Counter()
        self._children = defaultdict(list)
        links = set()
        for element in page.elements:
            if element.parent in links or (
                element.tag == "a" and "href" in parse_attributes(element)
            ):
                links.add(element)
        for block in page.blocks:
            fragments = [
                fragment for fragment in block.pieces if fragment[0] not in boilerplate
            ]
            if text := " ".join("".join(part for _, part in fragments).split()):
                link_chars = sum(
                    len(part.strip()) for element, part in fragments if element in links
                )
                self._add_paragraph(block.owner, text, min(link_chars, len(text)))
        for element in reversed(page.elements[1:]):
            if element in self._chars:
                self._children[element.parent].append(element)
                for counts in (self._chars, self._linked):
                    counts[element.parent] += counts[element]

    def article_parts(self) -> set[Element]:
        """Return the top-scoring container and the siblings that belong to the same article."""
        best = self._whole(max(self._received, key=self._score))
        if self._linked[best] == self._chars[best]:
            return set()
        core = self._core(best)
        siblings = self._children[best.parent]
        is_complete = core.tag == "article" or self._has_headline(core)
        return {
            best,
            *(
                sibling
                for sibling in siblings
                if self._continues(core, is_complete, sibling)
            ),
        }

    def is_menu(self, element: Element) -> bool:
        is_container = element.tag in CONTAINER_TAGS or element.tag in (
            "ul",
            "ol",
            "dl",
        )
        is_cell = element.tag in ("td", "th")
        return (
            is_container
            and not is_cell
            and self._link_density(element) > MENU_LINK_DENSITY
        )

    def _add_paragraph(self, owner: Element, text: str, link_chars: int) -> None:
        n_commas = sum(map(text.count, ",，、،"))
        score = (1 + n_commas + min(len(text) / 100, 3)) * min(
            len(text) / FULL_PARAGRAPH_CHARS, 1
        )
        self.paragraphs.append((owner, text))
        self._chars[owner] += len(text)
        self._linked[owner] += link_chars
        ancestor = owner.parent if owner.tag in PARAGRAPH_TAGS else owner
        for weight in ANCESTOR_WEIGHTS:
            if ancestor is not None:
                self._received[ancestor] += score * weight
                ancestor = ancestor.parent

    def _link_density(self, element: Element) -> float:
        return self._linked[element] / max(self._chars[element], 1)

    def _discounted(self, element: Element) -> float:
        return self._received[element] * (1 - self._link_density(element))

    def _score(self, element: Element) -> float:
        weight = ARTICLE_WEIGHT if element.tag == "article" else 1
        weight *= HEADLINE_WEIGHT if self._has_headline(element) else 1
        weight *= NAME_WEIGHT if has_content_marker(element) else 1
        return weight * self._discounted(element)

    def _has_headline(self, element: Element) -> bool:
        return any(child.tag == "h1" for child in self._children[element])

    def _whole(self, element: Element) -> Element:
        """Walk up to the enclosing article, if any, then past lists and single-child wrappers."""
        ancestor = element
        while ancestor is not None and ancestor.tag != "article":
            ancestor = ancestor.parent
        element = ancestor or element
        while element.parent and (
            element.tag in TEXT_GROUP_TAGS or len(self._children[element.parent]) == 1
        ):
            element = element.parent
        return element

    def _continues(self, core: Element, is_complete: bool, sibling: Element) -> bool:
        """Check if a sibling continues ``core``. Complete articles accept only similar siblings."""
        if self._link_density(sibling) > MENU_LINK_DENSITY:
            return False
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in TEXT_GROUP_TAGS:
            return not is_complete
        sibling_core = self._core(sibling)
        meets_threshold = self._discounted(
            sibling_core
        ) >= SIBLING_SHARE * self._discounted(core)
        if _element_signature(sibling_core) == _element_signature(core):
            return (
                meets_threshold
                or core.tag == "section"
                or (core.tag == "div" and all(_element_signature(core)))
            )
        is_article_part = (
            sibling_core.tag == "section"
            or self._discounted(sibling_core) >= SIBLING_POINTS
        )
        is_content = has_content_marker(sibling_core) or (
            is_article_part and not is_complete
        )
        return meets_threshold and is_content and core.tag != "article"

    def _core(self, element: Element) -> Element:
        """Descend through single-child wrappers and return the innermost content container."""
        while element.tag != "article" and len(self._children[element]) == 1:
            (child,) = self._children[element]
            if child.tag in PARAGRAPH_TAGS or self._chars[child] < self._chars[element]:
                break
            element = child
        return element


def _element_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, parse_attributes(element).get("class")
