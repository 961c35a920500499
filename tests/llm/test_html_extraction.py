"""Tests for wrapper induction and main text extraction, using synthetic pages."""

from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.html_extraction import extract_main_text, induce_wrappers, main_text
from haulsight.llm.html_tokens import parse_page
from haulsight.llm.wrappers import from_json, merge, to_json
from tests.llm.corpora import add_conflicting_columns, generate_text
from tests.support import assert_rows, create_df


def learn_wrapper(*htmls):
    return from_json(to_json(merge(*map(parse_page, htmls))))


def pages(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows).repartition(3)
    )


@pytest.mark.parametrize(
    "htmls, expression",
    [
        (["<h1>Books</h1><p>a", "<h1>Books</h1><p>b"], "<h1>#fixed</h1><p>#text</p>"),
        (["<li>a", "<li>b<li>c<li>d"], "(<li>#text</li>)+"),
        (["<dt>a<dd>b<dt>c<dd>d", "<dt>e<dd>f"], "(<dt>#text</dt><dd>#text</dd>)+"),
        (
            ["<div class=by>a</div><main>b</main>", "<main>c</main>"],
            "(<div.by>#text</div>)?<main>#text</main>",
        ),
        (["<p>a<h2>b</h2><p>c", "<p>d"], "((<h2>#text</h2>)?(<p>#text</p>)?)+"),
        (["<tr><td>a<td>b<tr><td>c", "<tr><td>d"], "(<tr>(<td>#text</td>)+</tr>)+"),
    ],
)
def test_mismatches_become_slots_and_groups(htmls, expression):
    assert (
        str(learn_wrapper(*htmls))
        == str(learn_wrapper(*htmls[::-1]))
        == f"<html>{expression}</html>"
    )


FRAGMENTS = "<div> </div> <p> </p> <li> <ul> </ul> <td> <tr> <nav> <article> <a href=x> a b < <!--"
TAG_SOUP = st.lists(
    st.sampled_from([*FRAGMENTS.split(), "<div class=x>", " "]), max_size=40
).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4), TAG_SOUP)
def test_alignment_with_any_wrapper_preserves_all_blocks(training_htmls, html):
    def collect_blocks(root):
        return sorted(
            block for node in root.walk() if node.slot for block in node.slot.blocks
        )

    page = parse_page(html)
    wrapper = learn_wrapper(*training_htmls)
    assert collect_blocks(merge(wrapper, page)) == collect_blocks(page)
    assert len(main_text(page, wrapper)) <= len(html)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><h1> A\n b </h1><p>c<b>d</b><br>e<p>f</article>", "A b cd e f"),
        (
            "<p>&amp;lt; &#233;&#x41;&nbsp;&copy; 1 < 2 &#" + "9" * 5000,
            "&lt; éA © 1 < 2 \ufffd",
        ),
        (
            '<title>t</title><p>a<script>x = "</p>"</script>b<!-- <p>c -->d<style>p {}',
            "abd",
        ),
        ('<P title="a > b">c</P><p hidden>d<p style="display: none">e', "c"),
        ("<nav>a</nav><article></article><div>b</div><footer>c", ""),
        (
            "<article><p>a</p><div class='ad-slot'><div>x</div>x</div><form>x</form>"
            "<aside>x</aside><p>b</p><section id=comments><article><p>x x</article></section>",
            "a b",
        ),
        (
            "<form><div class='has-sidebar'><main><p>a</main><div class=sideBar_widget>x",
            "a",
        ),
        (
            "<article><h2 id=social-life>a</h2><pre><span class=comment>b</span></pre>",
            "a b",
        ),
        (
            "<article><ul><li><a href=1>a</a></ul><div><a href=2>x</a> | <a href=3>x</a>",
            "a",
        ),
        ("<div>" * 5000 + "a<nav>x</nav>b", "a b"),
        ("<header><h1>x</h1></header><article><header><h1>a</h1><p>x</header>b", "a b"),
    ],
    ids=range(11),
)
def test_extracts_main_text_without_wrapper(html, text):
    assert main_text(parse_page(html), None) == text


def make_unmarked_page(n):
    """Return the HTML and expected article text for a page with no semantic markup."""
    title = generate_text(4, n)
    paragraphs = [generate_text(5 + n % 40, (n, k)) for k in range(1 + n % 4)]
    comments = [
        f"<div class=e><h4>{k}</h4><p>{generate_text(60, (k, n, 0))}</div>"
        for k in range(n % 6)
    ]
    html = (
        f"<div class=a><a href=/>Home</a> | <a href=/{n}>{generate_text(2, -n)}</a></div>"
        + "<div class=b>We are moving to a new address soon.</div>" * (n % 2)
        + f"<div class=w><div class=c><h1>{title}</h1><p>{paragraphs[0]}</p>"
        + "<div class=f>Do you like what you read? Then tell a friend.</div>"
        + "".join(f"<p>{paragraph}" for paragraph in paragraphs[1:])
        + f"</div><div class=d>{''.join(comments)}</div></div><div>{generate_text(150, 'terms')}</div>"
    )
    return html, " ".join([title, *paragraphs])


def test_wrapper_removes_boilerplate_without_semantic_markup(spark):
    rows = [
        (n, f"https://site{n % 5 // 3}.example/{n}", make_unmarked_page(n)[0])
        for n in range(120)
    ]
    assert induce_wrappers(pages(spark, rows)).count() == 2
    result = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert_rows(result, [(n, make_unmarked_page(n)[1]) for n in range(120)])
    assert "tell a friend" in main_text(parse_page(make_unmarked_page(1)[0]), None)


def digits_to_letters(n):
    return "".join(chr(ord("q") + int(digit)) for digit in str(n))


def make_page_with_notice(n, box="c", beside=""):
    """Return the ID, URL, HTML and expected text of an article containing an unmarked notice."""
    title = generate_text(4, n)
    first = generate_text(30, (n, 1))
    second = generate_text(30, (n, 2))
    html = (
        f"{beside}<div class={box}><h1>{title}</h1><p>{first}</p>"
        f"<div class=f>Do you like what you read? Then tell a friend.</div><p>{second}</p></div>"
    )
    return n, f"https://site.example/{n}", html, f"{title} {first} {second}"


def assert_pages_counted_and_extracted(spark, cases):
    pages_df = pages(spark, [case[:3] for case in cases])
    wrappers = induce_wrappers(pages_df)
    nodes = [
        node for row in wrappers.collect() for node in from_json(row.wrapper).walk()
    ]
    title_slots = [
        subnode.slot
        for node in nodes
        if node.tag == "h1"
        for subnode in node.walk()
        if subnode.slot
    ]
    assert sum(slot.count for slot in title_slots) == len(cases)
    assert_rows(
        extract_main_text(pages_df, wrappers).select("page_id", "url", "html", "text"),
        cases,
    )
    return wrappers


def test_host_with_too_many_layouts_for_one_wrapper(spark):
    cases = [
        make_page_with_notice(n, box=digits_to_letters(n % 400)) for n in range(2400)
    ]
    cases += [
        (-n, f"https://small.example/{n}", *make_unmarked_page(n)) for n in range(1, 40)
    ]
    wrappers = assert_pages_counted_and_extracted(spark, cases)
    unseen_df = pages(
        spark, [(1, "https://site.example/", "<div class=new><p>a"), (2, None, None)]
    )
    assert_rows(
        extract_main_text(unseen_df, wrappers).select("page_id", "text"),
        [(1, "a"), (2, "")],
    )


def test_removes_shared_boilerplate_from_pages_with_unique_layouts(spark):
    menus = [
        f"<nav><div class={digits_to_letters(n)}><ul><li><a href=/>Home</a></nav>"
        for n in range(400)
    ]
    assert_pages_counted_and_extracted(
        spark, [make_page_with_notice(n, beside=menu) for n, menu in enumerate(menus)]
    )


@pytest.mark.parametrize("kinds", [1, 800])
def test_pages_exceeding_wrapper_size_limit(spark, kinds):
    items = "".join(
        f"<li class={digits_to_letters(k % kinds)}><a href=/>{k}</a>"
        for k in range(800)
    )
    cases = [
        make_page_with_notice(n, beside=f"<nav><ul>{items}</ul></nav>")
        for n in range(12)
    ]
    assert assert_pages_counted_and_extracted(spark, cases).count() == 1


LAYOUTS = {
    "flat": (
        "<div>{menu}</div><div class=a>{ad}</div><h1>{title}</h1>{body}<div class=b>{remarks}</div>"
    ),
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{remarks}</div><div>{ad}</div>",
    "table": "<table><tr><td>{menu}<tr><td>{ad}<td><b>{title}</b><br>{lines}<td><p>{aside}</table>",
    "subheaded": (
        "<h1>Site</h1><div id=a><h2>{title}</h2>{body}</div><div id=b><h2>More</h2>{aside}</div>"
    ),
    "untitled": (
        "<div class=a><p>{aside}</div><div class=b><p>{title}{body}</div><ol>{items}</ol>{ad}"
    ),
    "split": (
        "<div class=a><div class=b><h1>{title}</h1></div><div class=c>{body}</div></div>{remarks}"
    ),
    "boxed": (
        "<main><div class=a><div class=p>{title}</div>{boxes}</div>"
        "<div class=b>{aside}</div></main>"
    ),
    "nested": "<article><h1>{title}</h1>{body}<div class=b>{remarks}</div></article>",
    "teasing": "<div class=a><h1>{title}</h1>{body}</div><article>{aside}</article>",
    "marked": (
        "<article><h1>{title}</h1>{body}</article><section><article>{aside}</article></section>"
    ),
}


MISLEADING_LAYOUTS = {
    "article in a form": "<form><nav>{menu}</nav><article><h2>{title}</h2>{body}</article></form>",
    "box in a form": "<form><div>{menu}</div><div class=a><h1>{title}</h1>{body}</div></form>",
    "titled form": "<form><h1>{ad}</h1><p>{aside}</form><div><h2>{title}</h2>{body}</div>",
    "article in a frame": (
        "<div class=content-sidebar-wrap><article><header><h1>{title}</h1></header>"
        "<div>{body}</div></article><aside>{aside}</aside></div>"
    ),
    "box in a frame": (
        "<div class=sidebar-right><div><h1>{title}</h1>{body}</div>"
        "<div class=sidebar><h1>{ad}</h1>{aside}</div></div>"
    ),
    "teaser in a sidebar": "<div><p>{title}{body}</div><div class=left-sidebar><article>{aside}",
    "named main": "<nav>{menu}</nav><main class=nav-left><h1>{title}</h1>{body}</main>",
    "named article": "<article class='topic-social-life wide-header'><h1>{title}</h1>{body}",
    "named title": "<article><h1 class=page-header>{title}</h1>{body}</article>",
    "named header": "<div><div class=post-header><h1>{title}</h1>{ad}</div>{body}</div>",
    "deep header": "<article><div><header><hgroup><h1>{title}</h1><p>{ad}</header>{body}</article>",
    "header of main": "<main><header><h1>{title}</h1><nav><h2>{ad}</nav></header>{body}</main>",
    "header of the site": "<div class=header><h1>{ad}</h1></div><h2>{title}</h2>{body}",
    "hidden header": "<article><header hidden><h2>{ad}</h2></header><h1>{title}</h1>{body}",
    "dialog": "<div class=modal><div><h1>{ad}</h1>{aside}</div></div><h2>{title}</h2>{body}",
    "video": "<article><h1>{title}</h1><video src=a>{ad}</video>{body}</article>",
}


def render_page(template, n):
    title = generate_text(4, n)
    paragraphs = [generate_text(10 + n % 60, (n, k)) for k in range(1 + n % 7)]
    comments = [
        f"<b>{generate_text(1, (k, n))}</b><p>{generate_text(25, (k, n, 0))}</p>"
        for k in range(n % 5)
    ]
    html = template.format(
        menu=" | ".join(
            f"<a href=/>{generate_text(1, (n, k, 1))}</a>" for k in range(3 + n % 3)
        ),
        ad=generate_text(8, -n),
        aside=generate_text(30, (n, "aside")),
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        lines="<br><br>".join(paragraphs),
        boxes="".join(f"<div class=p>{paragraph}</div>" for paragraph in paragraphs),
        remarks="".join(f"<div class=r>{comment}</div>" for comment in comments),
        items="".join(f"<li>{comment}</li>" for comment in comments),
    )
    return html, " ".join([title, *paragraphs])


def assert_articles_extracted(template):
    htmls, articles = zip(*(render_page(template, n) for n in range(1, 40)))
    wrapper = reduce(merge, (learn_wrapper(html) for html in htmls))
    assert tuple(main_text(parse_page(html), wrapper) for html in htmls) == articles


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_without_class_or_id_hints(layout):
    assert_articles_extracted(LAYOUTS[layout])


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_separates_content_from_boilerplate_despite_misleading_markup(layout):
    assert_articles_extracted(MISLEADING_LAYOUTS[layout])


def test_edge_case_rows(spark):
    paragraphs = [generate_text(10, n) for n in range(20_000)]
    duplicate_template = "<article><div>same</div><p>words</article><footer>{}"
    cases = [
        (1, None, None, ""),
        (2, "http://a.example/", "", ""),
        (None, "no url at all", "plain text", "plain text"),
        (3, None, "<p>hostless", "hostless"),
        (4, "http://a.example/", "<p>".join(paragraphs), " ".join(paragraphs)),
        *[
            (5, "http://b.example/", duplicate_template.format(n // 2), "same words")
            for n in range(12)
        ],
    ]
    result = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_rows(result.select("page_id", "url", "html", "text"), cases)


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
