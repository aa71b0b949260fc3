"""Main content extraction from web pages using per-host wrapper induction.

1. A sample of each host's pages is aligned and merged into a *template*, a tree of numbered slots.
2. Every page of the host is aligned with the template, and Spark counts the texts in each slot.
   Each block also fills slots keyed by its tag path, which need no template. These are counted
   per host and per *layout*, the set of a page's tag paths outside its prose.
   A text is *constant* if it appears in a slot on most pages that fill that slot. A slot is
   *rotating* if nearly all its texts recur, as ads do. The template and counts form the wrapper.
3. Extraction aligns each page again. The article is the subtree containing the page-specific text,
   excluding template blocks.

Sidebars, ads and comments can differ on every page, and a host may have only one page, so elements
marked up as boilerplate are dropped during parsing (see ``dom``).
"""

import functools
import itertools
import json
from collections.abc import Iterator
from enum import IntEnum

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    greatest,
    inline_outer,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerloom.llm.corpus import (
    add_lookup_column,
    limit_arrow_batch_size,
    text_or_empty,
)
from ledgerloom.llm.dom import TEXT, Node, match_trees, parse
from ledgerloom.llm.urls import url_host
from ledgerloom.plans.frames import unique_column_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize

# Pages sampled and maximum slots per template, which bound the cost of alignment. Tag path slots
# still cover every block of every page.
TEMPLATE_PAGES = 4
MAX_SLOTS = 500

# Number of nodes a template keeps at each end of a long run of similar siblings.
_SIBLING_RUN_END_SIZE = 2

# A constant block inside the article is dropped only if it appears on at least this fraction and
# number of the host's pages. More pages are required inside an explicit ``article`` element.
_STABLE_SHARE = 0.9
_FIRM_PAGES, _FIRM_PAGES_IN_ARTICLE = 3, 6

_ROTATING_SHARE, _ROTATING_PAGES = 0.8, 8
_MENU_LINK_SHARE = 0.8

# Prose elements, which are never selected as the article root.
_PROSE_TAGS = frozenset(
    [TEXT, *"p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl figure".split()]
)
_CELL_TAGS = frozenset(["td", "th", "dt", "dd"])

# Sentinel digest used to count the pages that fill a slot with any text.
_ANY_TEXT = -1


class _SlotKind(IntEnum):
    """The part of a page that a slot identifies."""

    PAGE = 0  # The whole page, counted per host or per layout.
    NODE = 1  # A node of the host's template.
    LAYOUT_PATH = 2  # All blocks with the same tag path within a layout.
    PLACE = 3  # One such block, keyed by its and its ancestors' indices among same-label siblings.
    HOST_PATH = 4  # All blocks with the same tag path, across layouts.


_LAYOUT_SLOT_KINDS = [_SlotKind.LAYOUT_PATH.value, _SlotKind.PLACE.value]


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``host`` and ``wrapper`` for each host whose pages repeat text in the same position.

    Pages are deduplicated by visible text, so copies of an article do not make it constant.
    """
    limit_arrow_batch_size(pages.sparkSession)
    pages = pages.select(
        url_host("url").alias("host"), text_or_empty("html").alias("html")
    )
    pages = pages.filter((col("host") != "") & (col("html") != ""))
    templates = materialize(_build_templates(pages))

    @arrow_udf("array<struct<kind: int, slot: long, digest: long>>")
    def compute_slot_values(htmls: pa.Array, template_jsons: pa.Array) -> pa.Array:
        get_template = functools.cache(_load_template)
        slot_value_type = pa.struct(
            {"kind": pa.int32(), "slot": pa.int64(), "digest": pa.int64()}
        )
        rows = [
            pa.array(
                [_extract_slot_values(parse(page), *get_template(template_json))],
                pa.list_(slot_value_type),
            )
            for page, template_json in zip(
                htmls.to_pylist(), template_jsons.to_pylist(), strict=True
            )
        ]
        return pa.chunked_array(rows, pa.list_(slot_value_type)).combine_chunks()

    counts = (
        add_lookup_column(pages, "template", col("host"), templates)
        .select("host", compute_slot_values("html", "template").alias("fillings"))
        .distinct()
        .select("host", inline_outer("fillings"))
        .groupBy("host", "kind", "slot", "digest")
        .count()
    )
    slot_struct = struct("kind", "slot", "filled", "rotates", "constants")
    slots = (
        _select_informative_slots(materialize(counts.filter(col("count") > 1)))
        .groupBy("host")
        .agg(collect_list(slot_struct).alias("slots"))
    )
    wrapper_json = to_json(struct("template", sort_array("slots").alias("slots")))
    return slots.join(templates, "host").select("host", wrapper_json.alias("wrapper"))


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each row's ``html`` into ``text``, joining blocks with one space.

    If ``wrappers`` is omitted, they are induced from ``pages``. If a ``url`` has no host, or its
    host has no wrapper, extraction relies on markup alone. Null or empty HTML yields an empty
    string, and long or malformed HTML is parsed in full. All rows and other columns are preserved.
    """
    limit_arrow_batch_size(pages.sparkSession)
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers

    @arrow_udf("string")
    def extract_articles(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        get_wrapper = functools.cache(_Wrapper)
        rows = zip(htmls.to_pylist(), wrapper_jsons.to_pylist(), strict=True)
        return pa.array(
            [
                get_wrapper(wrapper_json).extract(parse(page))
                for page, wrapper_json in rows
            ],
            pa.string(),
        )

    wrapper_col = unique_column_name(pages, "wrapper")
    with_wrappers = add_lookup_column(
        pages, wrapper_col, url_host("url"), wrappers.select("host", "wrapper")
    )
    return with_wrappers.withColumn(
        "text", extract_articles(text_or_empty("html"), wrapper_col)
    ).drop(wrapper_col)


def _select_informative_slots(recurring_counts: DataFrame) -> DataFrame:
    """Aggregate recurring text counts by slot, keeping constant, rotating and page-count slots."""
    slot_keys = ["host", "kind", "slot"]
    count = col("count")
    kind = col("kind")
    is_text = col("digest") != _ANY_TEXT
    fill_count = col("filled")
    # A layout shared by only two pages may just be two versions of the same article.
    has_min_support = (count >= _FIRM_PAGES) | ~kind.isin(_LAYOUT_SLOT_KINDS)
    totals = recurring_counts.filter(~is_text & has_min_support).select(
        *slot_keys, count.alias("filled")
    )
    constant = when(is_text & (2 * count > fill_count), struct("digest", count))
    rotation_threshold = greatest(lit(_ROTATING_PAGES), _ROTATING_SHARE * fill_count)
    is_single_block = kind.isin(_SlotKind.NODE.value, _SlotKind.PLACE.value)
    return (
        skew_join(recurring_counts, totals, slot_keys)
        .groupBy(*slot_keys, fill_count)
        .agg(
            sort_array(collect_list(constant)).alias("constants"),
            F.sum(when(is_text, count).otherwise(0)).alias("recurring"),
        )
        .withColumn(
            "rotates", is_single_block & (col("recurring") >= rotation_threshold)
        )
        .filter(
            col("rotates") | (size("constants") > 0) | (kind == _SlotKind.PAGE.value)
        )
    )


def _build_templates(pages: DataFrame) -> DataFrame:
    """Build each host's template as JSON. Each task shuffles only a few pages per host."""

    @arrow_udf("string")
    def merge_samples(samples: pa.Array) -> pa.Array:
        trees = (
            functools.reduce(_merge_into_template, map(parse, htmls), Node(""))
            for htmls in samples.to_pylist()
        )
        return pa.array(
            [json.dumps(_serialize_tree(tree)) for tree in trees], pa.string()
        )

    sample_window = Window.partitionBy("host").orderBy(xxhash64("html"))
    sampled_pages = pages.withColumn("rank", row_number().over(sample_window)).filter(
        col("rank") <= TEMPLATE_PAGES
    )
    samples = sampled_pages.groupBy("host").agg(
        sort_array(collect_set("html")).alias("pages")
    )
    return samples.select("host", merge_samples("pages").alias("template"))


def _merge_into_template(template: Node, page: Node) -> Node:
    """Insert a page's unmatched nodes into the template, each after its last matched sibling."""
    matches = dict(match_trees(_trim_template(page), template)[1])
    for node, template_node in matches.items():
        position = 0
        for child in node.children:
            if child in matches:
                position = template_node.children.index(matches[child])
            else:
                template_node.children.insert(position, child)
            position += 1
    return _trim_template(template)


def _trim_template(root: Node) -> Node:
    """Shorten runs of similar siblings and keep the first ``MAX_SLOTS`` nodes, breadth-first."""

    def get_signature(node: Node) -> tuple:
        return node.label, {child.label for child in node.children}

    nodes = [root]
    for node in nodes:
        trimmed_children = []
        for _, siblings in itertools.groupby(node.children, get_signature):
            run = list(siblings)
            trimmed_children += (
                run[:_SIBLING_RUN_END_SIZE]
                + run[_SIBLING_RUN_END_SIZE:][-_SIBLING_RUN_END_SIZE:]
            )
        node.children = trimmed_children[: MAX_SLOTS - len(nodes)]
        nodes += node.children
    return root


def _serialize_tree(node: Node) -> list:
    return [node.label, node.digest, *map(_serialize_tree, node.children)]


def _load_template(outline: str) -> tuple[Node, dict[Node, int]]:
    """Deserialize a JSON template into its tree and a mapping from node to slot id."""

    def build_node(label: int, digest: int, *children: list) -> Node:
        return Node("", label, digest, [build_node(*child) for child in children])

    template = build_node(*json.loads(outline))
    return template, {node: slot_id for slot_id, node in enumerate(template.walk())}


def _hash_key(*parts: int) -> int:
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) >> 1


def _extract_block_paths(page: Node) -> tuple[int, list[tuple[Node, int, int]]]:
    """Return the page's layout hash and each text block with its tag path and position hashes."""
    layout_paths = set()
    blocks = []
    stack = [(page, 0, 0, True)]
    while stack:
        node, path, position, in_layout = stack.pop()
        if in_layout := in_layout and node.tag not in _PROSE_TAGS:
            layout_paths.add(path)
        if node.text:
            blocks.append((node, path, position))
        child_paths = {
            label: _hash_key(path, label)
            for label in {child.label for child in node.children}
        }
        label_counts = dict.fromkeys(child_paths, 0)
        for child in node.children:
            label_counts[child.label] += 1
            child_position = _hash_key(position, child.label, label_counts[child.label])
            stack.append(
                (
                    child,
                    child_paths[child.label],
                    child_position,
                    in_layout and node.tag != "article",
                )
            )
    return _hash_key(*sorted(layout_paths)), blocks


def _assign_slots(
    page: Node, template: Node, slot_ids: dict[Node, int]
) -> tuple[int, list[tuple]]:
    """Return the page's layout hash and a ``(block, kind, slot)`` tuple per slot assignment."""
    matches = dict(match_trees(page, template)[1])
    (layout, blocks), slots = _extract_block_paths(page), []
    for node, path, position in blocks:
        slots += [
            (node, _SlotKind.LAYOUT_PATH, layout ^ path),
            (node, _SlotKind.PLACE, layout ^ position),
        ]
        slots.append((node, _SlotKind.HOST_PATH, path))
        if node in matches:
            slots.append((node, _SlotKind.NODE, slot_ids[matches[node]]))
    return layout, slots


def _extract_slot_values(
    page: Node, template: Node, slot_ids: dict[Node, int]
) -> list[tuple[int, int, int]]:
    """Return a page's distinct ``(kind, slot, digest)`` tuples, plus one ``_ANY_TEXT`` per slot."""
    layout, slots = _assign_slots(page, template, slot_ids)
    slot_values = {(_SlotKind.PAGE, 0, _ANY_TEXT), (_SlotKind.PAGE, layout, _ANY_TEXT)}
    for node, kind, slot in slots:
        slot_values.update([(kind, slot, node.digest), (kind, slot, _ANY_TEXT)])
    return sorted(slot_values)


class _Wrapper:
    """A host's template and slot counts. Without a definition, all text counts as page-specific."""

    def __init__(self, definition: str | None):
        wrapper = (
            json.loads(definition)
            if definition
            else {"template": "[0, 0]", "slots": []}
        )
        self._template = _load_template(wrapper["template"])
        slots = {(stats["kind"], stats["slot"]): stats for stats in wrapper["slots"]}
        self._filled = {slot: stats["filled"] for slot, stats in slots.items()}
        self._rotating = {slot for slot, stats in slots.items() if stats["rotates"]}
        self._constants = {
            (*slot, constant["digest"]): constant["count"]
            for slot, stats in slots.items()
            for constant in stats["constants"]
        }

    def extract(self, page: Node) -> str:
        # Map each constant block to its page count, or 0 unless it appears on nearly all pages of
        # the host or layout.
        constant_counts, rotating_nodes, ad_nodes = {}, set(), set()
        layout, slots = _assign_slots(page, *self._template)
        for node, kind, slot in slots:
            if page_count := self._constants.get((kind, slot, node.digest)):
                total_pages = self._filled[
                    _SlotKind.PAGE, layout if kind in _LAYOUT_SLOT_KINDS else 0
                ]
                constant_counts[node] = max(
                    constant_counts.get(node, 0),
                    page_count * (page_count >= _STABLE_SHARE * total_pages),
                )
            if (kind, slot) in self._rotating:
                rotating_nodes.add(node)
                # Values in an article's tables also recur, so avoid classifying them as ads.
                if node.tag not in _PROSE_TAGS and (
                    kind == _SlotKind.NODE or node.tag not in _CELL_TAGS
                ):
                    ad_nodes.add(node)
        weights = _compute_content_weights(
            page, rotating_nodes | constant_counts.keys()
        )
        if not weights[page]:
            # A page with no page-specific text is a duplicate, not an empty template.
            constant_counts, ad_nodes, weights = (
                {},
                set(),
                _compute_content_weights(page, set()),
            )

        article = _find_article_node(page, weights)
        min_pages = _FIRM_PAGES_IN_ARTICLE if article.tag == "article" else _FIRM_PAGES
        boilerplate = ad_nodes | {
            node
            for node, page_count in constant_counts.items()
            if page_count >= min_pages
        }
        return article.text or " ".join(_iter_text_blocks(article, boilerplate))


def _compute_content_weights(page: Node, boilerplate: set[Node]) -> dict[Node, int]:
    """Count the characters in each node's subtree, excluding boilerplate and link text."""
    weights = {}
    for node in reversed(list(page.walk())):
        text_weight = (
            node.size - node.linked if node.text and node not in boilerplate else 0
        )
        weights[node] = text_weight + sum(weights[child] for child in node.children)
    return weights


def _find_article_node(node: Node, weights: dict[Node, int]) -> Node:
    """Descend into the child with the page-specific text until that text spans several children."""

    def score_candidate(child: Node) -> tuple[bool, int]:
        has_article_markup = child.has_article or child.has_headline
        return child.has_article and child.has_headline, weights[child] * (
            4 if has_article_markup else 1
        )

    def is_continuation(sibling: Node, best: Node) -> bool:
        is_similar = sibling.label == best.label and bool(sibling.text) == bool(
            best.text
        )
        if best.has_article:
            return (
                is_similar
                and sibling.has_article
                and sibling.has_headline == best.has_headline
            )
        return is_similar or sibling.has_headline or sibling.tag in _PROSE_TAGS

    while node.children and node.tag != "article":
        best = max(node.children, key=score_candidate)
        siblings = [
            child for child in node.children if weights[child] and child is not best
        ]
        is_explicit_article, weight = score_candidate(best)
        lacks_majority = not is_explicit_article and 2 * weight <= weights[node]
        if (
            best.tag in _PROSE_TAGS
            or lacks_majority
            or any(is_continuation(sibling, best) for sibling in siblings)
        ):
            break
        node = best
    return node


def _iter_text_blocks(node: Node, boilerplate: set[Node]) -> Iterator[str]:
    for child in node.children:
        is_menu = (
            len(child.children) > 1 and child.linked >= _MENU_LINK_SHARE * child.size
        )
        if child.text and child not in boilerplate:
            yield child.text
        elif not is_menu:
            yield from _iter_text_blocks(child, boilerplate)
