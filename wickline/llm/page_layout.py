"""Parse a web page into text blocks and scored containers, identified by tag-class paths."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import lru_cache
from typing import NamedTuple

import xxhash

from wickline.llm import markup

# Tags, ARIA roles, and keywords in classes, ids and custom tags that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object search select svg "
    "template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner button comment complementary contentinfo dialog form menu menubar "
    "navigation search toolbar".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs consent cookie cookies footer gdpr login menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar".split()
)
HEADER_WORDS = frozenset({"header", "masthead", "topbar"})
ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
# A class name with one of these words describes a state or topic, not the element's purpose.
STATE_WORDS = frozenset(
    "category closed enabled has is no open tag with without".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

ARTICLE_BONUS = 1.5
# Minimum link count and link density for a list or container to be classified as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8
# Some frameworks wrap the whole page in one form. A real form has less non-link text than this.
MIN_FORM_TEXT_CHARS = 500

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"[0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Start tag -> (open tags it implicitly closes, scope tags that prevent this when nested in them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "main": (("header", "nav"), ()),
}

# FURNITURE is boilerplate. SUSPECT only looks like it by name and may wrap the whole article.
Mark = Enum("Mark", "PLAIN HEADER ARTICLE_HEADER SUSPECT FURNITURE")


@dataclass(slots=True, eq=False)
class Box:
    """A block-level element. Its metrics include those of its visible descendants.

    Both paths hash the tags, ids and classes from the body down. ``path`` also distinguishes unnamed
    siblings by position, while ``loose_path`` normalizes numbers, such as the one in ``post-123``.
    """

    tag: str
    parent: "Box | None" = None
    step: str = "body"
    path: int = 0
    loose_path: int = 1
    mark: Mark = Mark.PLAIN
    headings_only: bool = False
    is_leaf: bool = True
    shown: bool = True
    titled: bool = False
    articles: int = 0
    prose: int = 0
    link_chars: int = 0
    links: int = 0
    digest: int = 0
    score: float = 0

    def lineage(self) -> list["Box"]:
        """Return this box and its ancestors, up to the body."""
        boxes = [self]
        while boxes[-1].parent:
            boxes.append(boxes[-1].parent)
        return boxes

    def selector(self) -> str:
        return " > ".join(box.step for box in reversed(self.lineage()))

    def lies_on(self, paths: Collection[int]) -> bool:
        return self.path in paths or self.loose_path in paths

    def merit(self) -> float:
        return self.prose * ARTICLE_BONUS if self.tag == "article" else self.score


class Block(NamedTuple):
    box: Box
    text: str
    link_chars: int
    links: int


class Page:
    """A page's blocks and containers, excluding boilerplate and the host's ``template_paths``.

    A container's score is the number of non-link characters directly in it, plus half the score of
    each child container. The best one is therefore the innermost that holds most of the text.
    """

    def __init__(self, html: str, template_paths: Collection[int] = ()) -> None:
        outline = _OutlineParser(html)
        self._boxes = outline.boxes
        self.blocks = outline.blocks
        self.body = outline.boxes[0]
        for box in self._boxes:
            box.shown = (
                box.mark is not Mark.FURNITURE and box.path not in template_paths
            )
        self._measure()
        for box in self._boxes[1:]:
            box.shown &= not _is_menu(box) and (
                box.mark is not Mark.SUSPECT or self._wraps(box)
            )
        self._measure()
        self.containers = [box for box in self._boxes if box.tag in CONTAINER_TAGS]

    def best(self, preferred_paths: Sequence[int] = ()) -> Box:
        """Return the best container on the first matching preferred path, or else the best overall.

        A match without non-link text is skipped in favour of a later one that has some. The page's
        best container also overrides a match that is its ancestor, if it is on a preferred path and
        holds the headline. This stops a path learned from a host's index pages from pulling the
        surrounding boilerplate into its articles.
        """
        page_best = max(reversed(self.containers), key=Box.merit)
        matches_per_path = (
            [box for box in self.containers if box.lies_on([path])]
            for path in preferred_paths
        )
        candidates = [
            max(reversed(boxes), key=Box.merit) for boxes in matches_per_path if boxes
        ]
        selected = min(candidates, key=lambda box: not box.prose, default=page_best)
        if (
            page_best.titled
            and page_best.lies_on(preferred_paths)
            and selected in page_best.lineage()
        ):
            return page_best
        return selected

    def text_of(self, container: Box) -> str:
        """Return the text of all containers on this path, prefixed with the preceding headline."""
        subtree = self._within(container)
        block_indices = [
            i for i, block in enumerate(self.blocks) if block.box in subtree
        ]
        if block_indices and not container.titled:
            block_indices[:0] = self._headline(container, block_indices[0])
        return "\n\n".join(self.blocks[i].text for i in block_indices)

    def _within(self, container: Box) -> set[Box]:
        subtree = set()
        for box in self._boxes:
            if box.path == container.path or box.parent in subtree:
                subtree.add(box)
        return subtree

    def _headline(self, container: Box, first_index: int) -> list[int]:
        """Return the index of any h1 just before ``first_index`` or earlier in the same parent."""
        parent_subtree = (
            ()
            if container.parent in (None, self.body)
            else self._within(container.parent)
        )
        return [
            i
            for i, block in enumerate(self.blocks[:first_index])
            if block.box.tag == "h1" and not block.links
            if i == first_index - 1 or block.box in parent_subtree
        ][-1:]

    def _wraps(self, box: Box) -> bool:
        """Check if a ``SUSPECT`` box has most non-link text and the headline or the only article."""
        is_long_form = box.tag == "form" and box.prose >= MIN_FORM_TEXT_CHARS
        has_article = is_long_form or box.articles > (box.tag == "article")
        has_other_content = self.body.titled or self.body.articles > box.articles
        return (
            box.titled or (has_article and not has_other_content)
        ) and 2 * box.prose > self.body.prose

    def _measure(self) -> None:
        for box in self._boxes:
            box.shown = not box.parent or (box.shown and box.parent.shown)
            box.titled, box.articles = box.tag in ("h1", "main"), int(
                box.tag == "article"
            )
            box.prose = box.link_chars = box.links = box.digest = box.score = 0
        self._boxes = [box for box in self._boxes if box.shown]
        self.blocks = [block for block in self.blocks if block.box.shown]
        for box, text, link_chars, links in self.blocks:
            box.score = box.prose = box.prose + max(len(text) - link_chars, 0)
            box.link_chars += link_chars
            box.links += links
            box.digest = _hash_text(text, box.digest)
        for box in reversed(self._boxes[1:]):
            parent = box.parent
            parent.titled |= box.titled
            parent.articles += box.articles
            parent.prose += box.prose
            parent.link_chars += box.link_chars
            parent.links += box.links
            parent.digest = (parent.digest + box.digest) % 2**63
        for box in reversed(self._boxes[1:]):
            box.parent.score += box.score if _is_text_fragment(box) else box.score / 2


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    tag: str
    box: Box
    muted: bool
    linked: bool


class _OutlineParser:
    """Parse HTML into boxes and blocks in document order, inferring end tags as browsers do."""

    def __init__(self, html: str) -> None:
        self.boxes, self.blocks = [Box("body")], []
        self._stack = [_OpenElement("body", self.boxes[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._siblings: Counter[tuple[Box, str]] = Counter()
        self._pieces = []
        self._link_chars = 0
        self._links = 0
        self._after_break = False
        for token_type, tag, content in markup.tokenize_html(html):
            if token_type == markup.TEXT:
                self._write(content)
            elif tag == "br":
                self._break_line()
            elif token_type == markup.RAW or tag in ("html", "head", "body"):
                continue
            elif token_type == markup.START:
                self._start(tag, content)
            else:
                self._end(tag)
        self._end_block()

    def _write(self, content: str) -> None:
        current = self._stack[-1]
        if not current.muted:
            self._pieces.append(text := markup.unescape(content))
            self._after_break &= text.isspace()
            if current.linked and not text.isspace():
                self._link_chars += len(markup.normalize_whitespace(text))
                self._links += 1

    def _break_line(self) -> None:
        """Treat one ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._pieces:
            box = self._stack[-1].box
            text = markup.normalize_whitespace("".join(self._pieces))
            if text and (box.tag in markup.HEADING_TAGS or not box.headings_only):
                self.blocks.append(Block(box, text, self._link_chars, self._links))
            self._pieces, self._link_chars, self._links = [], 0, 0

    def _start(self, tag: str, content: str) -> None:
        if tag in markup.BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        if tag in markup.VOID_TAGS or (
            content.endswith(("/", "/ ")) and tag in BOILERPLATE_TAGS
        ):
            return
        _, box, skip_text, in_link = self._stack[-1]
        selector_suffix, kind = _classify_element(
            tag, content if tag != "a" or "class" in content else ""
        )
        is_custom_block = (
            "-" in tag and kind is not Mark.PLAIN and box.tag in CONTAINER_TAGS
        )
        if tag in markup.BLOCK_TAGS or is_custom_block:
            self._end_block()
            self.boxes.append(box := self._new_box(tag, box, selector_suffix, kind))
        elif kind in (Mark.SUSPECT, Mark.FURNITURE):
            # Syntax-highlighted code also uses classes such as "comment".
            skip_text |= tag in BOILERPLATE_TAGS or not self._deepest(("pre", "code"))
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, box, skip_text, in_link or (tag == "a" and "href" in content)
            )
        )

    def _new_box(self, tag: str, parent: Box, selector_suffix: str, kind: Mark) -> Box:
        if kind is Mark.HEADER:
            kind = (
                Mark.ARTICLE_HEADER
                if self._deepest(("article", "main"))
                else Mark.FURNITURE
            )
        parent.is_leaf = False
        step = loose_step = tag + selector_suffix
        if selector_suffix:
            loose_step = tag + _DIGITS.sub("0", selector_suffix)
        elif tag in CONTAINER_TAGS:
            self._siblings[parent, tag] += 1
            step = f"{tag}:{self._siblings[parent, tag]}"
        paths = _hash_text(step, parent.path), _hash_text(loose_step, parent.loose_path)
        headings_only = parent.headings_only or kind is Mark.ARTICLE_HEADER
        return Box(tag, parent, step, *paths, kind, headings_only)

    def _end_implied(self, tag: str) -> None:
        if self._stack[-1].box.tag == "p":
            self._close(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            while (depth := self._deepest(tags_to_close)) > self._deepest(scope_tags):
                self._close(depth)

    def _end(self, tag: str) -> None:
        if tag in markup.BLOCK_TAGS:
            self._end_block()
        if not (
            depth := self._deepest(
                markup.HEADING_TAGS if tag in markup.HEADING_TAGS else (tag,)
            )
        ):
            return
        element = self._stack[depth]
        parent = self._stack[depth - 1]
        if parent.box is not self._stack[-1].box:
            # A misnested end tag of a formatting-only element leaves the blocks inside it open.
            if element[1:] == parent[1:]:
                return
            self._end_block()
        self._close(depth)

    def _deepest(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


@lru_cache(maxsize=1024)
def _classify_element(tag: str, content: str) -> tuple[str, Mark]:
    """Return an element's stable id and classes as a CSS selector suffix, along with its kind."""
    attrs = markup.parse_attributes(content)
    selectors = [f"#{name}" for name in attrs.get("id", "").split()]
    selectors += [f".{name}" for name in sorted(set(attrs.get("class", "").split()))]
    words_by_selector = {
        name: {word.lower() for word in _NAME_WORD.findall(name)} for name in selectors
    }
    stable_selectors = {
        name: words
        for name, words in words_by_selector.items()
        if words.isdisjoint(STATE_WORDS)
    }
    # Ignore a heading's id: it repeats the heading text and says nothing about its role on the page.
    keyword_sets = (
        w
        for name, w in stable_selectors.items()
        if name[0] == "." or tag not in markup.HEADING_TAGS
    )
    custom_tag_words = tag.split("-") if "-" in tag else ()
    words = set(attrs.get("itemprop", "").split()).union(
        custom_tag_words, *keyword_sets
    )

    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    is_explicit_boilerplate = (
        tag in BOILERPLATE_TAGS or attrs.get("role", "").lower() in BOILERPLATE_ROLES
    )
    # Both are ambiguous: opinion articles use "comment", and open dialogs set aria-hidden on the rest.
    is_comment = words & COMMENT_WORDS
    is_aria_hidden = attrs.get("aria-hidden") == "true"
    if (
        is_hidden
        or is_explicit_boilerplate
        or (is_comment and tag not in ("article", "main"))
    ):
        kind = Mark.FURNITURE
    elif tag == "form" or is_comment or is_aria_hidden or words & BOILERPLATE_WORDS:
        kind = Mark.SUSPECT
    elif tag == "header" or (
        words & HEADER_WORDS and (custom_tag_words or tag in CONTAINER_TAGS)
    ):
        kind = Mark.ARTICLE_HEADER if words & ARTICLE_WORDS else Mark.HEADER
    else:
        kind = Mark.PLAIN
    return "".join(stable_selectors), kind


def _is_text_fragment(box: Box) -> bool:
    """Check if a box is part of its parent's text, such as a bare ``div`` under a headline."""
    in_article = box.parent.titled and box.parent.tag != "body"
    is_paragraph = in_article and box.is_leaf and box.step.startswith("div:")
    return (
        is_paragraph or box.tag not in CONTAINER_TAGS or box.step.startswith("section:")
    )


def _is_menu(box: Box) -> bool:
    is_group = box.tag in ("ul", "ol", "div", "section", "td") and not box.titled
    link_density = box.link_chars / max(box.link_chars + box.prose, 1)
    return is_group and box.links >= MENU_LINKS and link_density >= MENU_SHARE


def _hash_text(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1
