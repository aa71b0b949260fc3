"""Parse HTML into a tree of text blocks and align trees with simple tree matching (Yang, 1991)."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

TEXT = "#text"

# Elements nested deeper than this are flattened; their text is preserved.
MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])
      (?!(?:[^<>]*[\s"'])?/>) .*?(?:</\1(?:[\s/][^<>]*)?>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])
    | \sstyle\s*=\s*(?:"[^"]*?|'[^']*?|[^\s"']*?)display\s*:\s*none""",
    re.IGNORECASE | re.VERBOSE,
)

# A trailing slash in an unquoted value, as in ``action=/search/``, does not self-close the tag.
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")

# Overlong character references are truncated because ``int`` rejects thousands of digits.
# Eight significant digits are already outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML element categories.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
_NO_NODE_TAGS = frozenset(
    "html head body area base br col embed hr input link meta param source track".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sidebar signup social sponsor sponsored subscribe widget".split()
)


@dataclass(eq=False, slots=True)
class Node:
    """An element with ``children``, or a leaf with the ``text`` of one block and its ``digest``.

    Nodes can match if they have the same ``label``, a hash of the tag and first class.
    ``furniture`` flags boilerplate. The last four fields aggregate the subtree: character count,
    link character count, and whether it contains an ``h1`` and an ``article`` or ``main`` element.
    """

    tag: str
    label: int = 0
    digest: int = 0
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    furniture: bool = False
    size: int = 0
    linked: int = 0
    has_headline: bool = False
    has_article: bool = False

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse(page: str) -> Node:
    """Parse a page into a tree of its visible text, dropping elements marked up as boilerplate.

    Decodes character references and collapses whitespace. Never raises on malformed markup.
    """
    open_nodes, open_tags = [root := Node("")], Counter()
    text_buffer, link_chars, in_link = [], 0, False

    def close_element() -> str:
        tag = open_nodes.pop().tag
        open_tags[tag] -= 1
        return tag

    tokens = [*_MARKUP_PATTERN.split(page), None, "/", "body", ""]
    for text, _, closing, tag, attributes in zip(*[iter(tokens)] * 5, strict=True):
        if text:
            text_buffer.append(_unescape_html(text))
            link_chars += in_link * len(text_buffer[-1])
        if not tag:
            continue
        tag = tag.lower()
        names = (
            _NAME_ATTRIBUTE_PATTERN.findall(attributes)
            if attributes and not open_tags["pre"]
            else []
        )
        is_boilerplate = not closing and _is_boilerplate(tag, attributes, names)
        if tag in _INLINE_TAGS:
            in_link = (
                not closing and "href" in attributes.lower() if tag == "a" else in_link
            )
            if tag in ("img", "wbr") or not (is_boilerplate or open_tags[tag]):
                continue
        if text_buffer and (block := " ".join("".join(text_buffer).split())):
            open_nodes[-1].children.append(_make_text_node(block, link_chars))
        text_buffer, link_chars = [], 0
        if closing:
            in_link = False
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag not in _NO_NODE_TAGS and not _SELF_CLOSING_PATTERN.search(
            attributes[-2:]
        ):
            while tag not in _INLINE_TAGS and open_nodes[-1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_element()
            parent, node = open_nodes[-1], Node(
                tag, _compute_node_label(tag, names), furniture=is_boilerplate
            )
            if len(open_nodes) < MAX_DEPTH:
                parent.children.append(node)
            elif not is_boilerplate:
                node.children = parent.children
            open_nodes.append(node)
            open_tags[tag] += 1
    _prune_tree(root, sum(node.size for node in root.walk()), in_article=False)
    return root


def match_trees(page: Node, template: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Return the score and node pairs of the best matching that preserves ancestry and order.

    The children of two matched nodes are aligned by dynamic programming. Each pair scores 1, or
    more if the texts are equal, so a static block aligns correctly among any number of paragraphs.
    """
    row = [(0, None)] * (len(template.children) + 1)
    for child in page.children:
        prev_row, row = row, [row[0]]
        for index, candidate in enumerate(template.children):
            best = (
                prev_row[index + 1]
                if prev_row[index + 1][0] > row[index][0]
                else row[index]
            )
            if child.label == candidate.label:
                score, pairs = match_trees(child, candidate)
                if prev_row[index][0] + score > best[0]:
                    best = prev_row[index][0] + score, (pairs, prev_row[index][1])
            row.append(best)
    (score, backpointer), matched_pairs = row[-1], [(page, template)]
    while backpointer:
        pairs, backpointer = backpointer
        matched_pairs += pairs
    return score + (8 if page.digest == template.digest != 0 else 1), matched_pairs


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _make_text_node(text: str, link_chars: int) -> Node:
    digest = xxhash.xxh3_64_intdigest(text.encode()) >> 1
    return Node(
        TEXT,
        digest=digest,
        text=text,
        size=len(text),
        linked=min(link_chars, len(text)),
    )


def _compute_node_label(tag: str, names: list[str]) -> int:
    """Hash the tag and first class, id or role, ignoring digits as they are often page-specific."""
    first_name = names[0].strip("\"'").split()[:1] if names else []
    return zlib.crc32(
        " ".join([tag, *_NAME_WORD_PATTERN.findall("".join(first_name))]).encode()
    )


def _is_boilerplate(tag: str, attributes: str, names: list[str]) -> bool:
    if (
        tag in _BOILERPLATE_TAGS
        or tag == "form"
        or (attributes and _HIDDEN_PATTERN.search(attributes))
    ):
        return True
    if not names or tag in _HEADING_TAGS:
        return False
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_WORD_PATTERN.findall(" ".join(names)))
    )


def _prune_tree(node: Node, page_size: int, in_article: bool) -> None:
    """Drop boilerplate and empty nodes, aggregate stats, and collapse single blocks into leaves."""
    node.has_headline, node.has_article = node.tag == "h1", node.tag in (
        "article",
        "main",
    )
    in_article |= node.has_article
    children, node.children = node.children, []
    for child in children:
        for subtree in (
            _extract_content_nodes(child, page_size, in_article)
            if child.furniture
            else [child]
        ):
            if not subtree.text:
                _prune_tree(subtree, page_size, in_article)
            if subtree.size:
                node.children.append(subtree)
                node.size, node.linked = (
                    node.size + subtree.size,
                    node.linked + subtree.linked,
                )
                node.has_headline |= subtree.has_headline
                node.has_article |= subtree.has_article
    if len(node.children) == 1 and node.children[0].tag == TEXT and node.tag:
        (block,), node.children = node.children, []
        node.text, node.digest = block.text, block.digest


def _extract_content_nodes(
    boilerplate: Node, page_size: int, in_article: bool
) -> list[Node]:
    """Return the boilerplate node if it wraps the main content, else any article headline in it."""
    subtree_nodes = list(boilerplate.walk())
    tags = {node.tag for node in subtree_nodes}
    has_article = "h1" in tags and not tags.isdisjoint(("article", "main"))
    has_most_text = 2 * sum(node.size for node in subtree_nodes) > page_size
    is_wrapper = has_article or (has_most_text and not tags.isdisjoint(("h1", "main")))
    if is_wrapper and boilerplate.tag not in _BOILERPLATE_TAGS:
        return [boilerplate]
    return [node for node in subtree_nodes if in_article and node.tag == "h1"][:1]
