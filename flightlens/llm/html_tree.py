"""Parse a web page into a tree of blocks, tolerating malformed markup as browsers do.

An element is ``[label, role, children]`` and a text block is ``[text, link_chars]``, so trees are JSON-serializable.
Inline markup is flattened to text, and content that a browser would not render is dropped.
"""

import html
import re
from functools import lru_cache

STORY = "story"
HEADER = "header"
FURNITURE = "furniture"
UNSEEN = "unseen"
# Text in deeper elements is attached to their ancestor at this depth, which bounds recursion in all tree traversals.
MAX_DEPTH = 64

# Standard HTML tags, grouped by layout and purpose.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | set(
        "article main header section div address center details summary fieldset hgroup".split()
    )
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, ids and ARIA roles that identify the headers and boilerplate around an article.
HEADER_WORDS = frozenset("header masthead topbar".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe signup login
    comment comments reply replies discussion""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style|itemprop", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attribute_text: str) -> tuple[str, str | None]:
    """Return an element's label (tag plus first class, id or ARIA role without digits) and inferred role, if any."""
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    label = f"{tag} {re.sub(r'\d+', '', names[0])}" if names else tag
    # Skip names such as "has-sidebar", which describe the layout rather than the element itself.
    own_names = " ".join(
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    words = {word.lower() for word in _NAME_WORD.findall(own_names)}
    if (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return label, UNSEEN
    if tag in HEADINGS and (tag == "h1" or "class" not in attributes):
        return label, None
    if tag == "header" or words & HEADER_WORDS:
        return label, HEADER
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return label, FURNITURE
    is_article = tag in ("article", "main") or attributes.get("role") in (
        "article",
        "main",
    )
    return label, (
        STORY if is_article or attributes.get("itemprop") == "articleBody" else None
    )


class _TreeBuilder:
    """Builds the block tree using a stack of open (tag, children) pairs. Inside skipped elements, children is None."""

    def __init__(self):
        self.root = ["page", None, []]
        self._open = [("", self.root[2])]
        self._n_open = {}
        self._parts = []
        self._link_chars = 0
        self._link_depth = None

    def text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if self._link_depth is not None:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._parts and self._open[-1][1] is not None:
            if block := " ".join("".join(self._parts).split()):
                self._open[-1][1].append([block, min(self._link_chars, len(block))])
            self._parts, self._link_chars = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        label, role = _classify_element(
            tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        if tag in BLOCK_TAGS or "-" in tag:
            self._start_block(tag, label, role)
        elif (
            role == UNSEEN
            or (role == FURNITURE and not self._n_open.get("pre"))
            or self._open[-1] == (tag, None)
        ):
            if not attributes.endswith("/"):
                self._push(tag, None)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None

    def end_tag(self, tag: str) -> None:
        if self._n_open.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_depth = None
        elif tag == "p":
            self.end_block()

    def finish(self) -> None:
        while len(self._open) > 1:
            self._pop()
        self.end_block()

    def _start_block(self, tag: str, label: str, role: str | None) -> None:
        self.end_block()
        tags_to_close = IMPLIED_END_TAGS.get(tag, HEADINGS if tag in PROSE_TAGS else ())
        while self._open[-1][0] == "p" or self._open[-1][0] in tags_to_close:
            self._pop()
        siblings = self._open[-1][1]
        if siblings is None or role == UNSEEN:
            self._push(tag, None)
        elif len(self._open) < MAX_DEPTH:
            siblings.append([label, role, []])
            self._push(tag, siblings[-1][2])
        else:
            self._push(tag, None if role in (HEADER, FURNITURE) else siblings)

    def _push(self, tag: str, children: list | None) -> None:
        self._open.append((tag, children))
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _pop(self) -> str:
        self.end_block()
        if self._link_depth == len(self._open):
            self._link_depth = None
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag


def parse_blocks(page: str) -> list:
    """Parse a page into its block tree in one pass, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(page.removeprefix("﻿"))
    builder.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.finish()
    return builder.root
