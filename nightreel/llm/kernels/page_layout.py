"""Parse an HTML page into text blocks, scored containers and boilerplate candidates.

Text is dropped here only for hidden elements and tags that never contain an article. Class names
and high link density only flag boilerplate candidates, which host-level evidence can override.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Tags grouped by their role in a page.
_CONTAINERS = {"article", "center", "div", "form", "main", "section", "td"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LISTS = {"dl", "ol", "table", "ul"}
_PROSE = {
    "article",
    "blockquote",
    "dd",
    "dt",
    "figure",
    "li",
    "p",
    "section",
    "table",
    "td",
    "th",
}
_BLOCKS = (
    _CONTAINERS
    | _HEADINGS
    | _LISTS
    | set(
        "address aside blockquote caption dd details dialog dt fieldset figcaption figure footer header"
        " hgroup hr li menu nav p pre summary tbody tfoot th thead tr".split()
    )
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select"
    " style svg template textarea title video".split()
)
_IGNORED_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, IDs and roles, grouped by what they indicate.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright dialog disqus footer gdpr menu menubar modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = {"header", "masthead"}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
_LAYOUT_WORDS = set(
    "area bar block bottom box button buttons container form inner item left link links list posts"
    " reader right section site slot text top unit user wrap wrapper".split()
)
_STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_BOILERPLATE_HEADING = re.compile(
    r"\W*\d*\s*(?:(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|advertisement|share this)[\W\d]*",
    re.IGNORECASE,
)

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_ID = re.compile(
    r"(?<![a-z0-9])(?=[a-f]*\d)[0-9a-f]{5,}(?![a-z0-9])|\d+", re.IGNORECASE
)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_MAX_LABEL_LENGTH = 40
_LIST_LINKS, _MENU_LINKS, _MENU_SHARE = 3, 5, 0.8
_WRAPPER_SHARE = 0.5
_DOUBTED_SHARE = 0.03
_CONTENT_BONUS = 3
_TITLE_BONUS = 3


class Container(NamedTuple):
    """A main-content candidate made up of elements that share a normalised DOM path.

    Attributes:
        path: a hash of all tags and classes along the path.
        label: the last path segment.
        spans: the start and exclusive end block index of each run of elements.
        is_marked: whether the elements contain the title, or have a content tag or keyword.
        is_eligible: whether the container can be selected without host-level evidence.
    """

    path: int
    label: str
    spans: list[list[int]]
    is_marked: bool
    is_eligible: bool


class BoilerplateCandidate(NamedTuple):
    """A block range that may be boilerplate, with its DOM path and page-level classification."""

    path: int
    first: int
    end: int
    is_furniture: bool


class Layout(NamedTuple):
    """A page's text blocks, containers (ranked best first) and boilerplate candidates."""

    blocks: list[str]
    containers: list[Container]
    doubts: list[BoilerplateCandidate]

    @property
    def choice(self) -> int:
        """The index of the container selected by page-level scoring: 0, or -1 for none."""
        return 0 if self.containers and self.containers[0].is_eligible else -1

    def text(self, index: int, overrides: Collection[int] = ()) -> str:
        """Return the text of the container at `index`, with nested boilerplate removed.

        `overrides` holds the indices of boilerplate candidates whose classification is inverted.
        """
        exclusions = [
            c for i, c in enumerate(self.doubts) if c.is_furniture != (i in overrides)
        ]
        exclusions.sort(key=lambda exclusion: exclusion.first, reverse=True)
        content_blocks = []
        for first, end in self.containers[index].spans if index >= 0 else ():
            start = first
            while exclusions and exclusions[-1].first < end:
                exclusion = exclusions.pop()
                if (
                    first <= exclusion.first
                    and exclusion.end - exclusion.first < end - first
                ):
                    content_blocks += self.blocks[start : exclusion.first]
                    start = max(start, exclusion.end)
            content_blocks += self.blocks[start:end]
        return "\n\n".join(content_blocks)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    first: int = 0
    end: int = 0
    path: int = 0
    label: str = "body"
    is_muted: bool = False
    # `is_suspect`: a name has a boilerplate keyword. `is_named_so`: it also has no unknown words.
    is_suspect: bool = False
    is_named_so: bool = False
    is_doubted: bool = False
    is_header: bool = False
    is_content: bool = False
    has_title: bool = False
    has_heading: bool = False
    has_main: bool = False
    links: int = 0
    link_size: int = 0
    plain_size: int = 0
    # Length of the prose outside nested containers, and the base score before bonuses.
    own_size: int = 0
    weight: float = 0
    children: list["_Element"] = field(default_factory=list)

    @property
    def stands_alone(self) -> bool:
        return self.has_title and self.tag != "section"

    @property
    def score(self) -> float:
        score = (
            self.weight * _CONTENT_BONUS**self.is_content * _TITLE_BONUS**self.has_title
        )
        if self.is_doubted:
            return score * _DOUBTED_SHARE * (self.has_heading or self.is_content)
        return score


def read_layout(html: str) -> Layout:
    """Parse a page into a `Layout`, tolerating malformed HTML."""
    parser = _LayoutParser()
    # HTMLParser fails on unknown marked sections, so treat them as comments, as browsers do.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-[")))
    parser.close()
    ranked = sorted(
        _group_containers_by_path(parser.closed), key=lambda item: item[0], reverse=True
    )
    return Layout(
        [text for text, _ in parser.blocks], [c for _, c in ranked], parser.doubts
    )


def _group_containers_by_path(
    elements: list[_Element],
) -> Iterator[tuple[tuple[bool, float], Container]]:
    """Yield (rank, container) per path. Spans include blocks between siblings, such as quotes."""
    for element in reversed(elements[:-1]):
        element.is_doubted |= element.parent.is_doubted
    elements_by_path: dict[int, list[_Element]] = {}
    for element in elements:
        is_container = element.tag in _CONTAINERS or element.parent is None
        if is_container and (element.plain_size or element.has_title):
            elements_by_path.setdefault(element.path, []).append(element)
    # A comment thread, however long, must not outrank an article not flagged as boilerplate.
    has_article = any(
        (el.has_title or el.tag == "article") and el.plain_size and not el.is_doubted
        for el in elements[:-1]
    )
    for path, group in elements_by_path.items():
        best = max(group, key=lambda el: el.score)
        parts = [
            el
            for el in group
            if el.is_doubted == best.is_doubted and not el.stands_alone
        ]
        parts, spans = [best] if best.stands_alone else parts, {}
        for part in parts:
            spans.setdefault(part.parent, [part.first, part.end])[1] = part.end
        rank = not (has_article and best.is_doubted), sum(part.score for part in parts)
        is_marked = (best.has_title or best.is_content) and not best.is_doubted
        yield rank, Container(
            path, best.label, list(spans.values()), is_marked, best.score > 0
        )


def _is_boilerplate_heading(heading: str) -> bool:
    return len(heading) < _MAX_LABEL_LENGTH and bool(
        _BOILERPLATE_HEADING.fullmatch(heading)
    )


def _extend_path_hash(path: int, segment: str) -> int:
    return xxhash.xxh3_64_intdigest(segment.encode(errors="replace"), seed=path) >> 1


class _LayoutParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, bool]] = []
        self.closed: list[_Element] = []
        self.doubts: list[BoilerplateCandidate] = []
        self._stack = [_Element("body")]
        self._inline: list[tuple[_Element, int]] = []
        self._open = Counter()
        self._text: list[str] = []
        self._link_size = self._muted = self._named_so = 0
        self._after_break = self._has_unnamed_text = False

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._text.append(data)
            if not data.isspace():
                self._after_break = False
                self._has_unnamed_text |= not self._named_so
            if self._open["a"]:
                self._link_size += len(data.strip())

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
        elif tag == "br":
            # A single <br> counts as whitespace; a second consecutive one ends the block.
            self._end_block() if self._after_break else self.handle_data(" ")
            self._after_break = True
        if tag in _IGNORED_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
            self._stack[-1].links += not self._muted
        element = self._described(tag, dict(attributes))
        if tag in _BLOCKS:
            self._stack.append(element)
        else:
            self._inline.append((element, len(self._stack)))
            self._named_so += element.is_named_so
        self._open[tag] += 1
        self._muted += element.is_muted

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        if tag in _BLOCKS:
            self._end_block()
        while self._open[tag] > target_depth >= 0:
            self._close_element() if tag in _BLOCKS else self._close_inline()

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._stack) > 1:
            self._close_element()
        self._score(self._ended())

    def _described(self, tag: str, attributes: dict) -> _Element:
        element = _Element(
            tag, self._stack[-1], len(self.blocks), path=self._stack[-1].path
        )
        element.is_muted = tag in _BOILERPLATE_TAGS
        element.is_suspect = element.is_named_so = tag == "form"
        element.is_header, element.is_content = tag == "header", tag in (
            "article",
            "main",
        )
        classes = (attributes.get("class") or "").split()
        if attributes:
            element.is_muted |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            element.is_muted |= bool(_HIDDEN.search(attributes.get("style") or ""))
            # Skip headings (IDs repeat the text) and code (classes are for syntax highlighting).
            hints = [
                attributes.get(name) or "" for name in ("id", "role", "itemprop")
            ] + classes
            if any(hints) and not (
                tag in _HEADINGS or self._open["pre"] or self._open["code"]
            ):
                for hint in hints:
                    if hint and not hint.startswith(_STATE_PREFIXES):
                        self._weigh_name(element, hint)
        if tag in _BLOCKS:
            names = {
                _GENERATED_ID.sub("*", name)
                for name in classes or [attributes.get("id") or ""]
            }
            element.label = ".".join([tag, *sorted(names - {""})])
        if tag in _CONTAINERS:
            element.path = _extend_path_hash(element.path, element.label)
        return element

    @staticmethod
    def _weigh_name(element: _Element, name: str) -> None:
        words = {word.lower() for word in _WORDS.findall(_GENERATED_ID.sub(" ", name))}
        element.is_header |= bool(words & _HEADER_WORDS) and element.tag in _CONTAINERS
        element.is_content |= bool(words & _CONTENT_WORDS)
        if words & _BOILERPLATE_WORDS:
            element.is_suspect = True
            element.is_named_so |= (
                not words - _BOILERPLATE_WORDS - _LAYOUT_WORDS - _CONTENT_WORDS
            )

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            element = self._stack[-1]
            link_size = min(self._link_size, len(text))
            is_heading = element.tag in _HEADINGS
            self.blocks.append((text, is_heading))
            if not self._has_unnamed_text:
                self._doubt(
                    element, "inline", len(self.blocks) - 1, len(self.blocks), True
                )
            element.has_title |= element.tag == "h1"
            element.has_heading |= is_heading and not _is_boilerplate_heading(text)
            element.link_size += link_size
            if not is_heading:
                element.plain_size += len(text) - link_size
                element.own_size += len(text) - link_size
        self._text, self._link_size, self._has_unnamed_text = [], 0, False

    def _close_inline(self) -> None:
        element, _ = self._inline.pop()
        self._open[element.tag] -= 1
        self._muted -= element.is_muted
        self._named_so -= element.is_named_so

    def _ended(self) -> _Element:
        self.closed.append(element := self._stack.pop())
        element.end = len(self.blocks)
        return element

    def _doubt(
        self, element: _Element, reason: str, first: int, end: int, exclude: bool
    ) -> None:
        if first < end:
            path = _extend_path_hash(element.path, f"{element.label} {reason}")
            self.doubts.append(BoilerplateCandidate(path, first, end, exclude))

    def _close_element(self) -> None:
        while self._inline and self._inline[-1][1] >= len(self._stack):
            self._close_inline()
        element, parent = self._ended(), self._stack[-1]
        self._open[element.tag] -= 1
        self._muted -= element.is_muted
        element.has_main |= element.tag == "main"
        reason, element.is_doubted = self._suspicion(element)
        if reason == "header" and (element.is_content or self._in_article()):
            # Preserve the headings in an article's own header.
            for index in range(element.first, element.end):
                if not self.blocks[index][1]:
                    self._doubt(element, reason, index, index + 1, True)
            parent.has_title |= element.has_title
            parent.has_heading |= element.has_heading
        elif reason:
            self._doubt(element, reason, element.first, element.end, element.is_doubted)
        if element.tag in _CONTAINERS:
            self._score(element)
        if element.is_doubted:
            return
        parent.has_heading |= element.has_heading
        parent.links += element.links
        parent.link_size += element.link_size
        parent.plain_size += element.plain_size
        parent.has_title |= element.has_title
        parent.has_main |= element.has_main
        if element.tag in _CONTAINERS:
            parent.children.append(element)
        else:
            parent.own_size += element.own_size
            parent.children += element.children

    def _in_article(self) -> bool:
        return bool(self._open["article"] or self._open["main"])

    def _suspicion(self, element: _Element) -> tuple[str | None, bool]:
        """Return why the element is a boilerplate candidate (or None) and whether to exclude it."""
        if element.has_main or element.first == element.end:
            return None, False
        first_text, starts_with_heading = self.blocks[element.first]
        is_link_dense = (
            element.links >= _LIST_LINKS
            and element.link_size
            >= _MENU_SHARE * (element.link_size + element.plain_size)
        )
        if element.is_header:
            return "name" if element.is_suspect else "header", True
        if element.has_title and (element.plain_size or not element.is_suspect):
            return None, False
        if (
            element.tag in _CONTAINERS
            and starts_with_heading
            and _is_boilerplate_heading(first_text)
        ):
            return "caption", True
        if element.is_suspect:
            is_prose = (
                element.tag in _PROSE or starts_with_heading
            ) and not is_link_dense
            return "name", element.is_named_so or not is_prose
        if not is_link_dense or element.tag not in _CONTAINERS | _LISTS:
            return None, False
        if element.tag in _CONTAINERS or element.first == element.parent.first:
            return "links", True
        # A link list within prose is content if the preceding block introduces it or it is short.
        prev_text, is_heading = self.blocks[element.first - 1]
        is_introduced = is_heading or prev_text.endswith(":")
        is_content = element.parent.plain_size and (
            is_introduced or element.links < _MENU_LINKS
        )
        return "links", not is_content or _is_boilerplate_heading(prev_text)

    def _score(self, element: _Element) -> None:
        """Set the element's weight from its own prose and its best-scoring group of children.

        The group is discounted unless the element is an article or completes the group, by adding
        a title or combining its members.
        """
        groups: dict[tuple, list[_Element]] = {}
        for child in element.children:
            groups.setdefault((child.path, child.stands_alone), []).append(child)
        best = max(
            groups.values(), key=lambda group: sum(el.score for el in group), default=[]
        )
        covers_text = (
            element.own_size + sum(el.plain_size for el in best) == element.plain_size
        )
        adds_title = element.has_title and not any(el.has_title for el in best)
        child_weight = sum(el.weight for el in best)
        if element.tag == "article" or covers_text and (adds_title or len(best) > 1):
            element.is_content |= any(el.is_content for el in best)
            element.weight = 1 + element.own_size + child_weight
        else:
            element.weight = (
                element.own_size + _WRAPPER_SHARE * child_weight + (not best)
            )
        element.children = []
