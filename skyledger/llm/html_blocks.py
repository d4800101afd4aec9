"""Parse an HTML page into text blocks and their containers, dropping obvious boilerplate."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("div ol ul".split())
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "audio button canvas object select svg template video".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr li".split()
    )
    | frozenset("ol p pre summary table tbody tfoot th thead tr ul".split())
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that identify an element as boilerplate or content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Names with these prefixes describe an element's surroundings or topic, not its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MAX_PATH_DEPTH = 6
_INHERITED_SHARE = 0.5
_TAG_BONUS, _NAME_BONUS = 3, 1.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.9

_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_RE = re.compile(r"\d+")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Container:
    """A candidate main-content element, spanning the blocks from ``first`` to ``last`` (exclusive).

    ``steps`` holds the tag and first class of the element and its nearest ancestors, without positions or digits, so
    the path is stable across pages built from one template. The score counts non-link characters, halving those of
    nested containers at each level, which favours the tightest container around a large body of text. The tag or
    name ``bonus`` applies in full only to the container's own text.
    """

    steps: tuple[str, ...]
    classes: str
    bonus: float
    first: int
    last: int = 0
    own_chars: int = 0
    inherited_chars: float = 0

    @property
    def path(self) -> str:
        return ">".join(self.steps)

    @property
    def score(self) -> float:
        return (
            self.bonus * self.own_chars
            + min(self.bonus, _NAME_BONUS) * self.inherited_chars
        )


@dataclass(slots=True)
class _OpenElement:
    """An element that has not been closed yet. ``muted`` is the reason its text is excluded, or empty if it is kept."""

    tag: str
    muted: str
    linked: bool
    in_article: bool
    block_depth: int
    container: Container
    begun_at: tuple[int, int, int] = (0, 0, 0)


class Page:
    """A parsed page's text ``blocks`` and ``containers``, both in document order. The first container is the body.

    ``is_title`` flags each block that is an ``h1`` heading with no link text.
    Unclosed and unmatched tags are handled much as in a browser. Parsing takes linear time in the page size.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.is_title: list[bool] = []
        self.containers = [Container(("body",), "", 1, 0)]
        self._stack = [_OpenElement("body", "", False, False, 0, self.containers[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._links = 0
        self._running_chars = [(0, 0)]
        for text, is_closing, tag, raw_attributes in _iter_tags(html):
            if text and not self._stack[-1].muted:
                self._read(
                    unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            if is_closing:
                self._close(tag)
            elif tag and tag not in _DOCUMENT_TAGS:
                self._open(tag, raw_attributes)
        self._end_block()
        self._pop_to(1)
        self.containers[0].last = len(self.blocks)

    def _read(self, text: str) -> None:
        self._pieces.append(text)
        if self._stack[-1].linked:
            self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                total_chars, total_link_chars = self._running_chars[-1]
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(text)
                self.is_title.append(
                    not link_chars
                    and self._stack[self._stack[-1].block_depth].tag == "h1"
                )
                self._running_chars.append(
                    (
                        total_chars + len(text) - text.count(" "),
                        total_link_chars + link_chars,
                    )
                )
                self._stack[-1].container.own_chars += len(text) - link_chars
            self._pieces, self._link_chars = [], 0

    def _open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack[depth := self._stack[-1].block_depth].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop_to(depth)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith(("'/", '"/', " /"))
            or raw_attributes == "/"
        ):
            return
        parent = self._stack[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        keywords = _attribute_keywords(attributes)
        is_link = tag == "a" and "href" in attributes
        element = _OpenElement(
            tag,
            _exclusion_reason(tag, attributes, keywords, parent),
            parent.linked or is_link,
            parent.in_article or tag == "article",
            len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth,
            parent.container,
            (len(self.blocks), len(self.containers), self._links),
        )
        self._links += is_link and not element.muted
        if tag in _CONTAINER_TAGS and not element.muted and not parent.in_article:
            element.container = self._container(
                tag, attributes, keywords, parent.container
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def _container(
        self,
        tag: str,
        attributes: dict[str, str],
        keywords: set[str],
        parent: Container,
    ) -> Container:
        classes = attributes.get("class", "").split()
        selector = (
            f".{classes[0]}"
            if classes
            else f"#{attributes['id']}" if attributes.get("id") else ""
        )
        steps = (*parent.steps, tag + _DIGITS_RE.sub("*", selector))[-_MAX_PATH_DEPTH:]
        is_main_content = tag in ("article", "main") or attributes.get("role") == "main"
        bonus = (
            _TAG_BONUS
            if is_main_content
            else _NAME_BONUS if keywords & _CONTENT_KEYWORDS else 1
        )
        self.containers.append(
            Container(steps, " ".join(classes), bonus, len(self.blocks))
        )
        return self.containers[-1]

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or depths[-1] > self._stack[-1].block_depth
            or self._has_effect(depths[-1])
        ):
            self._pop_to(depths[-1])

    def _has_effect(self, depth: int) -> bool:
        """Check if an inline element changes exclusion or link state, and so must close despite an open child block."""
        element = self._stack[depth]
        parent = self._stack[depth - 1]
        return (element.muted, element.linked) != (parent.muted, parent.linked)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._stack.pop()
            self._depths[element.tag].pop()
            inner = element.container
            outer = self._stack[-1].container
            if element.tag in _LIST_TAGS and self._is_menu(element):
                first_block, first_container, self._links = element.begun_at
                del (
                    self.blocks[first_block:],
                    self.is_title[first_block:],
                    self._running_chars[first_block + 1 :],
                )
                del self.containers[first_container:]
            elif inner is not outer:
                inner.last = len(self.blocks)
                outer.inherited_chars += _INHERITED_SHARE * (
                    inner.own_chars + inner.inherited_chars
                )

    def _is_menu(self, element: _OpenElement) -> bool:
        """Check if an element meets the link count and link density thresholds for a menu."""
        first_block, _, initial_links = element.begun_at
        chars, link_chars = (
            end - start
            for end, start in zip(
                self._running_chars[-1], self._running_chars[first_block]
            )
        )
        return (
            self._links - initial_links >= _MENU_LINKS
            and link_chars >= _MENU_LINK_SHARE * chars
        )


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is closing, name, raw attributes) for each tag, skipping raw text such as scripts."""
    position = 0
    while markup := _MARKUP_RE.search(html, position):
        closing_slash, tag, raw_attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], bool(closing_slash), tag, raw_attributes
        position = markup.end()
        if (
            tag in _RAW_TEXT_TAGS
            and not closing_slash
            and not raw_attributes.endswith("/")
        ):
            position = _RAW_TEXT_END_RE_BY_TAG[tag].search(html, position).start()
    yield html[position:], False, "", ""


def _attribute_keywords(attributes: dict[str, str]) -> set[str]:
    """Extract lowercase keywords from an element's class, id and role attributes.

    If one name clearly indicates content, compound names such as ``sidebar-right`` are ignored as layout modifiers.
    """
    names = (
        name
        for key in ("class", "id", "role")
        if key in attributes
        for name in attributes[key].split()
    )
    word_sets = [
        set(map(str.lower, _NAME_WORD_RE.findall(name)))
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    if any(words and words <= _CONTENT_KEYWORDS for words in word_sets):
        word_sets = [
            words
            for words in word_sets
            if len(words) == 1 or words <= _CONTENT_KEYWORDS
        ]
    return set().union(*word_sets)


def _exclusion_reason(
    tag: str, attributes: dict[str, str], keywords: set[str], parent: _OpenElement
) -> str:
    """Return the reason an element's text is excluded, or an empty string if it is kept.

    Headings in an article's own header are kept, as is a ``main`` element wrapped in boilerplate.
    An article nested in another article is treated as a reader comment.
    """
    if (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE_RE.search(attributes["style"])
    ):
        return "hidden"
    if (
        tag == "main"
        and parent.muted not in ("hidden", "template")
        or tag == "article"
        and parent.muted == "form"
    ):
        return ""
    if parent.muted:
        return (
            ""
            if parent.muted == "article header" and tag in _HEADING_TAGS
            else parent.muted
        )
    boilerplate_keywords = keywords & _BOILERPLATE_KEYWORDS
    if tag == "header" or boilerplate_keywords == {"header"}:
        return (
            "article header"
            if parent.in_article or parent.container.bonus > 1
            else "header"
        )
    return (
        tag
        if tag in _BOILERPLATE_TAGS
        or boilerplate_keywords
        or tag == "article"
        and parent.in_article
        else ""
    )
