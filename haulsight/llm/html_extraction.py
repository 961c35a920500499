"""Extract the main text of web pages using per-host wrapper induction.

All pages of a host are generalised into its wrapper. Each page is then aligned with the wrapper,
which assigns the page's text to slots. The wrapper records which slots are fixed template text,
which are links, and which are repeated records such as comments. The article is the subtree of the
wrapper where the remaining text is concentrated.

A host with too many layouts for one wrapper gets several. All pages with the same layout contribute
to the same wrapper, and are extracted with it.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_hexdigest

from haulsight.llm.html_tokens import parse_page
from haulsight.llm.texts import text_blocks, text_udf, valid_text
from haulsight.llm.wrappers import (
    GROUP,
    LINKS,
    PROSE,
    Term,
    fold,
    from_json,
    merge,
    to_json,
)
from haulsight.operators.skew import salted_join
from haulsight.sources.scratch import materialize, materialize_with_metrics

# A wrapper above this size is full, and the host's remaining layouts go into another wrapper.
MAX_TERMS = 1500

# A host's partial wrappers are first merged in this many buckets, so no single task gets them all.
HOST_PARTS = 64

# Bytes of HTML that a task generalises at a time.
INDUCTION_BYTES = 8 * 1024**2

WRAPPERS_PER_BATCH = 256

# Approximate number of a host's layouts that one task packs into wrappers.
LAYOUTS_PER_PART = 5000

# A container inside an article counts as template once this many pages have the same text in it.
MIN_TEMPLATE_PAGES = 4

_PARTIAL_WRAPPER_SCHEMA = "host string, layout string, text string"
_WRAPPER_SCHEMA = "host string, wrapper string, layouts array<string>"


def _content_slots(term: Term) -> list[Term]:
    """Return the slots populated by the page, excluding boilerplate elements."""
    if term.slot:
        return [term] if term.slot.blocks else []
    return (
        []
        if term.furniture
        else [slot for child in term.children for slot in _content_slots(child)]
    )


def _is_record_list(term: Term) -> bool:
    """Return whether a term is a repeated group of several fields, such as comments or teasers."""
    is_container_group = term.tag == GROUP and term.children[0].tag in (
        "article",
        "div",
        "li",
    )
    return is_container_group and len(_content_slots(term)) > 1


def _content_weight(term: Term, one_record: bool = False) -> float:
    """Return the host's mean length of non-template, non-link text in the slots this page fills."""
    if slot := term.slot:
        mean_chars = slot.plain_chars / (slot.count if one_record else slot.pages)
        return bool(slot.blocks) * mean_chars / (slot.pages if slot.fixed else 1)
    if term.furniture:
        return 0.0
    one_record = one_record or _is_record_list(term)
    return sum(_content_weight(child, one_record) for child in term.children)


def _find_outermost(term: Term, tag: str) -> list[Term]:
    if term.furniture or term.tag == tag:
        return [] if term.furniture else [term]
    return [
        element for child in term.children for element in _find_outermost(child, tag)
    ]


def _title_weight(term: Term, heading_tag: str) -> float:
    titles = [
        slot
        for title in _find_outermost(term, heading_tag)
        for slot in _content_slots(title)
    ]
    return sum(_content_weight(title) for title in titles if not title.slot.fixed)


def _select_best_candidate(
    terms: Sequence[Term], heading_tag: str
) -> tuple[Term, bool]:
    """Select the term with the highest weight, preferring those with a title and enough body text.

    Returns the term and whether it has such a title and body.
    """
    weights = list(map(_content_weight, terms))
    title_weights = [_title_weight(term, heading_tag) for term in terms]
    has_title = [
        0 < title_weight < weight - max(weights) / 3
        for title_weight, weight in zip(title_weights, weights)
    ]
    best_idx = max(range(len(terms)), key=lambda i: (has_title[i], weights[i]))
    return terms[best_idx], has_title[best_idx]


def _find_article_container(term: Term, heading_tag: str) -> Term:
    """Descend to the innermost container that holds the entire article."""
    while term.children:
        best, has_title = _select_best_candidate(term.children, heading_tag)
        is_dominant = (
            has_title
            or 2 * _content_weight(best) > _content_weight(term)
            and not _title_weight(term, heading_tag)
        )
        if best.tag in PROSE or best.tag == GROUP or not is_dominant:
            break
        term = best
    return term


def _trim_to_prose(container: Term) -> Term:
    """If a container is mostly prose, drop the children before and after that prose."""
    weights = {
        i: _content_weight(child)
        for i, child in enumerate(container.children)
        if child.tag in PROSE
    }
    if 2 * sum(weights.values()) <= _content_weight(container):
        return container
    content_idx = [
        i for i in weights if not _is_template(_content_slots(container.children[i]))
    ] or weights
    return container._replace(
        children=container.children[min(content_idx) : max(content_idx) + 1]
    )


def _is_template(slots: list[Term]) -> bool:
    return all(
        term.slot.fixed and term.slot.pages > MIN_TEMPLATE_PAGES for term in slots
    )


def _article_slots(term: Term, container_tags: tuple[str, ...]) -> Iterator[Term]:
    """Yield populated slots, skipping link-only containers and template ones next to content."""
    for child in term.members():
        slots = _content_slots(child)
        if child.slot or not slots:
            yield from slots
            continue
        is_menu = child.tag in container_tags and all(
            slot.tag == LINKS for slot in slots
        )
        is_standalone = child.tag in container_tags or child.tag == "p" and child.label
        if not (
            is_menu
            or is_standalone
            and _is_template(slots)
            and not _is_template(_content_slots(term))
        ):
            yield from _article_slots(child, container_tags)


def _find_article_element(aligned: Term, heading_tag: str) -> Term | None:
    """Return the ``article`` without trailing records, or None if title and body are elsewhere."""
    article = _select_best_candidate(_find_outermost(aligned, "article"), heading_tag)[
        0
    ]
    title_is_outside = not _title_weight(article, heading_tag) and _title_weight(
        aligned, heading_tag
    )
    if title_is_outside and 2 * _content_weight(article) < _content_weight(aligned):
        return None
    tail = takewhile(lambda child: child.tag not in PROSE, reversed(article.children))
    has_records = any(
        _is_record_list(term)
        for container in tail
        if _content_slots(container)
        for term in container.walk()
    )
    return _trim_to_prose(article) if has_records else article


def main_text(page: Term, wrapper: Term | None) -> str:
    """Extract the article text from a parsed page using its host's wrapper."""
    aligned = merge(wrapper, page) if wrapper else page
    heading_tag = "h1" if _title_weight(aligned, "h1") else "h2"
    if article := _find_outermost(page, "article") and _find_article_element(
        aligned, heading_tag
    ):
        slots = _article_slots(article, ("div", "section"))
    else:
        regions = _find_outermost(
            aligned, "main" if _find_outermost(page, "main") else "html"
        )
        container = _find_article_container(
            _select_best_candidate(regions, heading_tag)[0], heading_tag
        )
        slots = _article_slots(_trim_to_prose(container), ("div", "section", "ul"))
    return " ".join(
        text for _, text in sorted(block for s in slots for block in s.slot.blocks)
    )


def _layout_signature(page: Term) -> str:
    """Hash a page's container structure, ignoring text and how often containers repeat.

    Pages with the same outer containers get signatures with a common prefix.
    """

    def iter_paths(term: Term, parent_path: tuple) -> Iterator[tuple]:
        for child in term.children:
            path = (*parent_path, (child.tag, child.label, child.furniture))
            if child.label or child.tag not in PROSE:
                yield path
            yield from iter_paths(child, path)

    unique_paths = list(dict.fromkeys(iter_paths(page, ())))
    paths_by_depth = [
        [path for path in unique_paths if len(path) == depth] for depth in range(1, 5)
    ]
    *depth_digests, full_digest = (
        xxh3_64_hexdigest(repr(paths).encode())
        for paths in [*paths_by_depth, unique_paths]
    )
    return "".join(digest[:4] for digest in depth_digests) + full_digest


def _layout_signature_column(html: Column | str) -> Column:
    def compute_signatures(htmls: pa.Array) -> pa.Array:
        signatures = [
            text and _layout_signature(parse_page(text)) for text in htmls.to_pylist()
        ]
        return pa.array(signatures, pa.string())

    return text_udf(compute_signatures, "string")(html)


def _exceeds_max_terms(wrapper: Term) -> bool:
    return sum(1 for _ in wrapper.walk()) > MAX_TERMS


def _extend_wrapper(wrapper: Term | None, other: Term) -> tuple[Term, bool]:
    """Return the wrapper merged with ``other``, and whether it is full after folding repeats."""
    merged = merge(wrapper, other) if wrapper else other
    if not _exceeds_max_terms(merged):
        return merged, False
    folded = fold(merged)
    return folded, _exceeds_max_terms(folded)


def _generalise_rows(
    rows: Iterator[tuple], parse: Callable[[str], Term]
) -> Iterator[tuple]:
    """Yield one wrapper per group of consecutive rows with the same host and layout.

    An empty layout represents the whole host. Its wrapper is null if the host needs more than one.
    """
    for (host, layout), group in groupby(rows, itemgetter(0, 1)):
        wrapper = None
        for *_, text in group:
            wrapper, is_full = (
                _extend_wrapper(wrapper, parse(text)) if text else (None, True)
            )
            if is_full and not layout:
                yield host, layout, None
                break
        else:
            yield host, layout, to_json(wrapper)


def _merge_layout_wrappers(
    layouts: Iterator[tuple[str, str]],
) -> Iterator[tuple[Term, list[str]]]:
    """Merge per-layout wrappers in order, starting a new wrapper whenever the current one is full.

    Every result has enough layouts to detect template text, even if each layout has only one page.
    """
    pending, wrapper, signatures = None, None, []
    for signature, wrapper_json in layouts:
        wrapper, is_full = _extend_wrapper(wrapper, from_json(wrapper_json))
        signatures.append(signature)
        if len(signatures) > MIN_TEMPLATE_PAGES:
            if pending:
                yield pending
                pending = None
            if is_full:
                pending = (wrapper, signatures)
                wrapper = None
                signatures = []
    if pending:
        wrapper = _extend_wrapper(wrapper, pending[0])[0]
        signatures = pending[1] + signatures
    yield wrapper, signatures


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for block in text_blocks(batches)
        for row in zip(*block.to_pydict().values())
    )


def _generalise_batches(
    batches: Iterator[pa.RecordBatch], parse: Callable
) -> Iterator[pa.RecordBatch]:
    results = _generalise_rows(_rows(batches), parse)
    while chunk := list(islice(results, WRAPPERS_PER_BATCH)):
        columns = [pa.array(column, pa.string()) for column in zip(*chunk)]
        yield pa.record_batch(columns, ["host", "layout", "text"])


def _pack_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (host, _), group in groupby(_rows(batches), itemgetter(0, 1)):
        for wrapper, signatures in _merge_layout_wrappers(row[2:] for row in group):
            row = {"host": host, "wrapper": to_json(wrapper), "layouts": signatures}
            yield pa.RecordBatch.from_pylist([row])


def _extract_host() -> Column:
    host_pattern = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#]*)"
    return lower(regexp_extract("url", host_pattern, 1)).alias("host")


def _reduce_to_wrappers(pages: DataFrame) -> DataFrame:
    """Reduce ``host, layout, text`` page rows to one wrapper per host and layout."""
    keys = "host", "layout"

    def induce_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches, INDUCTION_BYTES)
        sort_keys = [(key, "ascending") for key in keys]
        return _generalise_batches(
            (block.sort_by(sort_keys) for block in blocks), parse_page
        )

    def merge_partials(partials: DataFrame, *salt_cols: Column) -> DataFrame:
        partitioned = partials.repartition(*keys, *salt_cols).sortWithinPartitions(
            *keys, "text"
        )
        return partitioned.mapInArrow(
            lambda batches: _generalise_batches(batches, from_json),
            _PARTIAL_WRAPPER_SCHEMA,
        )

    partials = pages.select(*keys, "text").mapInArrow(
        induce_partials, _PARTIAL_WRAPPER_SCHEMA
    )
    return merge_partials(merge_partials(partials, pmod(xxhash64("text"), HOST_PARTS)))


def _induce_wrappers_by_layout(pages: DataFrame) -> DataFrame:
    """Induce as many wrappers as the ``host, text`` rows need, each listing its ``layouts``."""
    layouts = materialize(
        _reduce_to_wrappers(
            pages.withColumn("layout", _layout_signature_column("text"))
        )
    )
    bucket_counts = layouts.groupBy("host").agg(
        ceil(count("*") / LAYOUTS_PER_PART).alias("parts")
    )
    return (
        salted_join(layouts, bucket_counts, ["host"], "inner")
        .select(
            "host", pmod(xxhash64("layout"), "parts").alias("part"), "layout", "text"
        )
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", "layout")
        .mapInArrow(_pack_wrappers, _WRAPPER_SCHEMA)
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce JSON wrappers from ``url, html`` rows, materialized as ``host, wrapper, layouts``.

    Each host gets one wrapper with null ``layouts``, unless it would exceed ``MAX_TERMS``. In that
    case the host's pages are scanned again, and each layout is listed with the single wrapper that
    covers it. Pages are generalised map-side, so only partial wrappers are shuffled.
    """
    host_pages = pages.select(_extract_host(), valid_text("html").alias("text"))
    valid_pages = host_pages.filter("host != '' AND text != ''")
    is_full = col("text").isNull()
    hosts, metrics = materialize_with_metrics(
        _reduce_to_wrappers(valid_pages.withColumn("layout", lit(""))),
        full=count_if(is_full),
    )
    wrappers = hosts.filter(~is_full).select(
        "host",
        col("text").alias("wrapper"),
        lit(None).cast("array<string>").alias("layouts"),
    )
    if not metrics["full"]:
        return wrappers
    overflow_pages = salted_join(
        valid_pages,
        materialize(hosts.filter(is_full).select("host")),
        ["host"],
        "inner",
    )
    return wrappers.union(materialize(_induce_wrappers_by_layout(overflow_pages)))


def _with_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each ``host, row`` to its layout's ``wrapper``, falling back to the host's first."""
    if (
        "layouts" not in wrappers.columns
        or wrappers.select("layouts").dropna().isEmpty()
    ):
        return salted_join(rows, wrappers.select("host", "wrapper"), ["host"], "left")
    named_wrappers = wrappers.withColumn("name", coalesce(get("layouts", 0), lit("")))
    layout_lookup = named_wrappers.select(
        "host", explode("layouts").alias("layout"), "name"
    )
    host_defaults = layout_lookup.groupBy("host").agg(F.min("name").alias("first"))
    layout = _layout_signature_column(
        when(col("first").isNotNull(), make_valid_utf8("row.html"))
    )
    with_layout = salted_join(rows, host_defaults, ["host"], "left").withColumn(
        "layout", layout
    )
    with_wrapper_name = salted_join(
        with_layout, layout_lookup, ["host", "layout"], "left"
    ).select("host", "row", coalesce("name", "first", lit("")).alias("name"))
    return salted_join(
        with_wrapper_name, named_wrappers.drop("layouts"), ["host", "name"], "left"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add ``text`` to rows of ``url, html``: the article's blocks in order, joined by spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are excluded.
    ``wrappers`` may come from an earlier crawl; by default they are induced from these pages.

    Null or empty HTML produces empty text. A page without a host is extracted without a wrapper.
    Duplicate rows are preserved, and are not mistaken for template text. All other columns are
    preserved, but an existing ``text`` column is replaced.
    """

    def extract(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(from_json)
        pairs = (
            (html.as_py() or "", wrapper.as_py())
            for html, wrapper in zip(htmls, wrapper_jsons)
        )
        return pa.array(
            [
                main_text(parse_page(html), wrapper_json and load_wrapper(wrapper_json))
                for html, wrapper_json in pairs
            ]
        )

    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    rows = pages.drop("text").select(_extract_host(), struct("*").alias("row"))
    text = text_udf(extract, "string")(valid_text("row.html"), "wrapper")
    return _with_wrappers(rows, wrappers).select("row.*", text.alias("text"))
