"""Lenient HTML parsing for captured pages, run inside Arrow-batched UDFs.

Captured pages are parsed on the executors, one page per row, into a small
document tree built on the standard library's ``html.parser``.  Only the
fields the crawl needs leave the Python worker: everything downstream is
built-in Spark expressions.

Parsing rules (the crawl's notion of "text"):

* an end tag closes the nearest open element of that name and is ignored when
  none is open; unclosed elements stay open, so unclosed ``<p>`` nest;
* void elements (``br``, ``img``, ...) never hold children;
* script and style content, comments, doctype and processing instructions are
  never text; a comment still separates two text nodes;
* named and numeric entities are decoded, in text and in attribute values;
* an element's text is its text nodes in document order, each stripped of
  leading and trailing white space, empty ones dropped, joined by a separator.

The tree is walked without recursion, since unclosed tags nest deeply, and a
page that trips the tokenizer keeps whatever was parsed before the error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from jobsift.functions.text import slices

# Elements that can never have content (HTML void elements).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text that never counts as page text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))


class Node:
    """One element of the parsed page; children are Nodes or text strings.

    ``page`` lists the page's elements in document order, so those inside this one are
    ``page[first:end]``. An element that was never closed reaches to the end of the page.
    """

    __slots__ = ("tag", "attrs", "children", "page", "first", "end")

    def __init__(self, tag: str, attrs: dict, page: "list[Node]"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.page = page
        self.first = len(page)
        self.end: int | None = None

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[Node] = []
        self.root = Node("#document", {}, self.elements)
        self.stack = [self.root]
        self.pending: list[str] = []

    def updatepos(self, i, j):
        """Go on at ``j`` without counting lines, which nothing here asks for."""
        return j

    def _flush(self) -> None:
        if self.pending:
            text = "".join(self.pending)
            self.pending = []
            top = self.stack[-1]
            if top.tag not in RAW_TEXT_ELEMENTS:
                top.children.append(text)

    def _element(self, tag: str, attrs: list) -> Node:
        self._flush()
        node = Node(tag, {name: "" if value is None else value for name, value in attrs}, self.elements)
        self.elements.append(node)
        node.first += 1
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag in VOID_ELEMENTS:
            node.end = node.first
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = self._element(tag, attrs)
        node.end = node.first

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                for node in self.stack[depth:]:
                    node.end = len(self.elements)
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


def parse_document(markup: str | None) -> Node:
    """Parse a page leniently; never raises."""
    builder = _TreeBuilder()
    if markup:
        try:
            builder.feed(markup)
            builder.close()
        except Exception:
            pass
        builder._flush()
    return builder.root


def descendants(node: Node) -> list[Node]:
    """Element descendants of ``node`` in document order (not ``node`` itself)."""
    return node.page[node.first : node.end]


def text_nodes(node: Node):
    """Text nodes under ``node`` in document order."""
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, Node):
            stack.append(iter(child.children))
        else:
            yield child


def element_text(node: Node, separator: str) -> str:
    """Strip each text node, drop the empty ones, join with ``separator``."""
    parts = (piece.strip() for piece in text_nodes(node))
    return separator.join(piece for piece in parts if piece)


def raw_text(node: Node) -> str:
    """All text of ``node`` concatenated as it stands, not stripped."""
    return "".join(text_nodes(node))


def has_class(node: Node, token: str) -> bool:
    """Class attribute holds ``token`` as a whole white-space separated word."""
    value = node.attrs.get("class")
    return value is not None and token in value and (token in value.split() or value == token)


def class_contains(node: Node, fragment: str) -> bool:
    """Class attribute contains ``fragment`` anywhere."""
    value = node.attrs.get("class")
    return bool(value) and fragment in value


def find_all(node: Node, tag: str, token: str | None = None, attr: str | None = None):
    for element in descendants(node):
        if element.tag != tag:
            continue
        if token is not None and not has_class(element, token):
            continue
        if attr is not None and attr not in element.attrs:
            continue
        yield element


def find(node: Node, tag: str, token: str | None = None, attr: str | None = None):
    return next(find_all(node, tag, token, attr), None)


@dataclass(frozen=True)
class PageLayout:
    """Where a job board puts things: the selectors the extractors use."""

    card_class: str
    container_fragment: str
    company_class: str
    info_section_class: str
    info_title_class: str
    info_value_class: str
    item_class: str
    item_heading_tag: str
    item_content_class: str
    company_key: str
    untitled_key: str


# The crawled job board's markup: class names of listing cards, the job
# description wrapper (matched as a substring), company label, info sections
# and description items, plus the record key for the company and the key used
# for an info section without a title.
JOB_BOARD = PageLayout(
    card_class="job-item-2",
    container_fragment="job-description",
    company_class="company-name-label",
    info_section_class="job-detail__info--section",
    info_title_class="job-detail__info--section-content-title",
    info_value_class="job-detail__info--section-content-value",
    item_class="job-description__item",
    item_heading_tag="h3",
    item_content_class="job-description__item--content",
    company_key="Tên công ty",
    untitled_key="Không có tiêu đề",
)


def first_title(root: Node) -> str | None:
    title = find(root, "title")
    return None if title is None else raw_text(title)


def listing_links(root: Node, layout: PageLayout = JOB_BOARD) -> list[str]:
    """href of the first ``a`` having one, for every job card in order."""
    links = []
    for card in find_all(root, "div", layout.card_class):
        anchor = find(card, "a", attr="href")
        if anchor is not None:
            links.append(anchor.attrs["href"])
    return links


def description_container(root: Node, layout: PageLayout = JOB_BOARD) -> Node | None:
    for element in descendants(root):
        if element.tag == "div" and class_contains(element, layout.container_fragment):
            return element
    return None


def company_name(root: Node, layout: PageLayout = JOB_BOARD) -> str | None:
    label = find(root, "div", layout.company_class)
    anchor = None if label is None else find(label, "a")
    return None if anchor is None else element_text(anchor, "")


def info_fields(root: Node, layout: PageLayout = JOB_BOARD) -> list[dict]:
    pairs = []
    for section in find_all(root, "div", layout.info_section_class):
        title = find(section, "div", layout.info_title_class)
        value_div = find(section, "div", layout.info_value_class)
        if value_div is None:
            value = ""
        else:
            anchor = find(value_div, "a")
            value = element_text(anchor if anchor is not None else value_div, "")
        key = layout.untitled_key if title is None else element_text(title, "")
        pairs.append({"key": key, "value": value})
    return pairs


def description_items(container: Node, layout: PageLayout = JOB_BOARD) -> list[dict]:
    """One pair per item; key or value is None when the item lacks that part."""
    items = []
    for item in find_all(container, "div", layout.item_class):
        heading = find(item, layout.item_heading_tag)
        content = find(item, "div", layout.item_content_class)
        items.append(
            {
                "key": None if heading is None else element_text(heading, ""),
                "value": None if content is None else element_text(content, "\n"),
            }
        )
    return items


PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

LISTING_PAGE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
    ]
)

JOB_PAGE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("failure", T.StringType()),
        T.StructField("div_classes", T.StringType()),
        T.StructField("container_class", T.StringType()),
        T.StructField("container_text", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("info", T.ArrayType(PAIR)),
        T.StructField("items", T.ArrayType(PAIR)),
        T.StructField(
            "contents",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("text_lines", T.StringType()),
                        T.StructField("text_flat", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def parse_listing_page(markup: str | None, layout: PageLayout = JOB_BOARD) -> dict:
    root = parse_document(markup)
    return {"title": first_title(root), "hrefs": listing_links(root, layout)}


def page_failure(container: Node | None, layout: PageLayout = JOB_BOARD) -> str | None:
    """Why a page yields no record: no description container, or an item without heading or content."""
    if container is None:
        return "no_description"
    for item in find_all(container, "div", layout.item_class):
        if find(item, layout.item_heading_tag) is None or find(item, "div", layout.item_content_class) is None:
            return "bad_item"
    return None


def div_classes(root: Node) -> str:
    """The distinct class tokens of all ``div`` elements in code-point order, joined by one space."""
    return " ".join(sorted({token for div in find_all(root, "div") for token in div.classes()}))


def content_texts(container: Node, layout: PageLayout = JOB_BOARD) -> list[dict]:
    contents = find_all(container, "div", layout.item_content_class)
    return [{"text_lines": element_text(div, "\n"), "text_flat": element_text(div, "")} for div in contents]


def parse_job_page(markup: str | None, layout: PageLayout = JOB_BOARD, fields: tuple[str, ...] = tuple(JOB_PAGE.names)) -> dict:
    """The wanted ``fields`` of a job page; texts that nobody asked for are not put together."""
    root = parse_document(markup)
    container = description_container(root, layout)
    found = {
        "title": lambda: first_title(root),
        "failure": lambda: page_failure(container, layout),
        "div_classes": lambda: div_classes(root),
        "company": lambda: company_name(root, layout),
        "info": lambda: info_fields(root, layout),
        "container_class": lambda: None if container is None else container.attrs.get("class", ""),
        "container_text": lambda: None if container is None else element_text(container, "\n"),
        "items": lambda: [] if container is None else description_items(container, layout),
        "contents": lambda: [] if container is None else content_texts(container, layout),
    }
    return {name: found[name]() for name in fields}


def _page_udf(parse: Callable[[str | None], dict], schema: T.StructType):
    """Column function that parses texts one by one into structs; only a slice of a batch is in Python strings at a time."""
    kind = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slices(batch):
                yield pa.array([parse(text) for text in texts.to_pylist()], kind)

    # Non-deterministic keeps the optimizer from copying the call into filters.
    return parse_all.asNondeterministic()


def listing_page_udf(layout: PageLayout = JOB_BOARD):
    """Column function: decoded listing HTML -> struct<title, hrefs>."""
    return _page_udf(lambda markup: parse_listing_page(markup, layout), LISTING_PAGE)


def job_page_udf(layout: PageLayout = JOB_BOARD, fields: tuple[str, ...] = tuple(JOB_PAGE.names)):
    """Column function: decoded job-page HTML -> a struct of these ``JOB_PAGE`` fields."""
    return _page_udf(lambda markup: parse_job_page(markup, layout, fields), T.StructType([JOB_PAGE[name] for name in fields]))
