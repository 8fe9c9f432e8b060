"""The lenient HTML parser and the job-board extractors, without Spark."""

from jobsift.functions.html import (
    descendants,
    element_text,
    find,
    parse_document,
    parse_job_page,
    parse_listing_page,
)


def test_card_takes_first_anchor_with_href():
    page = '<div class="job-item-2"><a>t</a><a href="/x">x</a><a href="/y">y</a></div>'
    assert parse_listing_page(page)["hrefs"] == ["/x"]


def test_repeated_cards_and_decoys():
    page = (
        '<div class="job-item-2 top"><a href="/a">a</a></div>'
        '<div class="job-item-20"><a href="/decoy">d</a></div>'
        '<section><div class="x job-item-2"><a href="/a">again</a></div></section>'
        '<div class="job-item-2"><span>no link</span></div>'
    )
    assert parse_listing_page(page)["hrefs"] == ["/a", "/a"]


def test_empty_href_counts_and_entities_are_decoded():
    page = '<div class="job-item-2"><a href>e</a></div><div class="job-item-2"><a href="/j?a=1&amp;b=2">q</a></div>'
    assert parse_listing_page(page)["hrefs"] == ["", "/j?a=1&b=2"]


def test_script_end_tags_do_not_close_cards():
    page = '<div class="job-item-2"><script>document.write("</div>")</script><a href="/in">x</a></div>'
    assert parse_listing_page(page)["hrefs"] == ["/in"]


def test_title_is_not_stripped():
    assert parse_listing_page("<title> A &amp; B </title><title>2</title>")["title"] == " A & B "
    assert parse_listing_page("<p>no title</p>")["title"] is None


def test_text_nodes_are_stripped_and_joined():
    root = parse_document("<div>A <b>B</b>&nbsp;x<!-- c --><script>y</script><style>z</style> w</div>")
    div = find(root, "div")
    assert element_text(div, "") == "ABxw"
    assert element_text(div, "\n") == "A\nB\nx\nw"


def test_unclosed_paragraphs_nest_and_stray_end_tags_are_ignored():
    root = parse_document("<div><p>one<p>two</span><p>three</div><p>after")
    div = find(root, "div")
    assert element_text(div, "|") == "one|two|three"


def test_elements_are_listed_once_in_document_order():
    page = '<div id="a"><br><p>1<i/><p>2</b></div><ul><li>3<li>4'
    root = parse_document(page)
    inside = {node.attrs.get("id") or node.tag: [n.tag for n in descendants(node)] for node in descendants(root)}
    assert [n.tag for n in descendants(root)] == ["div", "br", "p", "i", "p", "ul", "li", "li"]
    assert inside["a"] == ["br", "p", "i", "p"] and inside["br"] == inside["i"] == []
    assert inside["ul"] == ["li", "li"] and [n.tag for n in descendants(find(root, "li"))] == ["li"]
    # A search reads the page's list and doesn't walk the tree again.
    for node in [root, *root.page]:
        node.children = []
    assert find(root, "ul") is root.page[5] and [n.tag for n in descendants(root.page[0])] == ["br", "p", "i", "p"]


JOB = """
<div class="company-name-label"><a href="/c">Công ty <b>Ví</b> Dụ</a></div>
<div class="job-detail__info--section">
  <div class="job-detail__info--section-content-title">Mức lương</div>
  <div class="job-detail__info--section-content-value">12 - 18 triệu</div>
</div>
<div class="job-detail__info--section">
  <div class="job-detail__info--section-content-value"><a>P</a>, <a>Q</a></div>
</div>
<div class="job-detail__info--section">
  <div class="job-detail__info--section-content-title"></div>
</div>
<div class="job-description-summary">
  <div class="job-description__item">
    <h3>Mô tả công việc</h3>
    <div class="job-description__item--content"><p>Viết <b>SQL</b><p>R&amp;D</div>
  </div>
</div>
"""


def test_job_page_fields():
    page = parse_job_page(JOB)
    assert page["company"] == "Công tyVíDụ"
    assert page["info"] == [
        {"key": "Mức lương", "value": "12 - 18 triệu"},
        {"key": "Không có tiêu đề", "value": "P"},
        {"key": "", "value": ""},
    ]
    assert page["container_class"] == "job-description-summary"
    assert page["items"] == [{"key": "Mô tả công việc", "value": "Viết\nSQL\nR&D"}]
    assert [c["text_flat"] for c in page["contents"]] == ["ViếtSQLR&D"]


def test_company_text_joins_without_separator():
    page = parse_job_page('<div class="company-name-label"><a>A <b>B</b></a></div>')
    assert page["company"] == "AB"
    assert page["container_class"] is None


def test_item_without_heading_is_marked():
    page = parse_job_page(
        '<div class="job-description"><div class="job-description__item">'
        '<div class="job-description__item--content">x</div></div></div>'
    )
    assert page["items"] == [{"key": None, "value": "x"}]


def test_lone_item_becomes_container_and_yields_no_items():
    page = parse_job_page(
        '<div class="job-description__item"><h3>A</h3><div class="job-description__item--content">x</div></div>'
    )
    assert page["container_class"] == "job-description__item"
    assert page["items"] == []


def test_empty_or_missing_page_never_raises():
    assert parse_job_page(None)["container_class"] is None
    assert parse_listing_page("<div class='job-item-2'><a href='/x'")["hrefs"] in ([], ["/x"])
