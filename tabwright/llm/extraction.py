"""Extract the main text of web pages using per-host wrapper induction.

For every text slot in a host's template, a wrapper records the text length, the link density and
how often the text repeats. The article is the element whose slots hold most of the varied, non-link
text. These statistics are aggregated over all pages of the host, so a one-line article is not
misclassified as boilerplate, nor a long advert as an article.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm import wrappers
from tabwright.llm.arrays import rebatch_by_bytes
from tabwright.llm.html_tokens import UNWANTED_NAMES, tokenize
from tabwright.llm.texts import sanitize_text
from tabwright.llm.wrappers import GROUP, PAGE, SLOT, Term
from tabwright.operators.joins import adaptive_join
from tabwright.runtime import materialize, get_shuffle_partitions

# Tags, and words in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_NAMES = UNWANTED_NAMES | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor subscribe widget".split()
)
# Text content elements, as opposed to layout containers.
PROSE_TAGS = {SLOT, *"blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()}
# Elements whose entries, such as "yes" or "salt", are often identical across articles.
LISTING_TAGS = {"dl", "figure", "ol", "table", "ul"}

_MAX_BUFFERED_HOSTS = 1000
_MAX_BUFFERED_TERMS = 200_000
_SIZE_CHECK_INTERVAL = 1000
# Larger wrappers are sent once per bucket of pages instead of being joined onto every page.
_MAX_INLINE_WRAPPER_BYTES = 2**15
_MERGE_FAN_IN = 64
_DOMINANT_SHARE = 2 / 3
_TEMPLATE_VARIETY_THRESHOLD = 0.25
_RECORD_DISCOUNT = 0.1
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` by aligning all of its pages (url, html).

    Each task aligns the pages in its partition, and a two-stage merge combines the results. Only
    wrappers are shuffled, so even a host with a third of the pages causes no skew. A wrapper grows
    with the host's templates and keeps aggregate statistics for every recurring slot.
    """

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, "html")
        return _merge_host_wrappers(
            (host, wrappers.build_page_wrapper(tokenize(html))) for host, html in rows
        )

    def merge_partition(
        batches: Iterable[pa.RecordBatch], final: bool
    ) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, "wrapper")
        return _merge_host_wrappers(
            ((host, wrappers.load_wrapper(serialized)) for host, serialized in rows),
            final,
        )

    host_pages = _select_with_host(pages).filter(F.col("host") != "")
    host_wrappers = host_pages.mapInArrow(
        infer_partition, "host string, wrapper string"
    )
    for keys in (["host", F.spark_partition_id() % _MERGE_FAN_IN], ["host"]):
        shuffled = (
            host_wrappers.select("*", F.struct(*keys).alias("key"))
            .repartition("key")
            .drop("key")
        )
        merge_fn = partial(merge_partition, final=len(keys) == 1)
        host_wrappers = shuffled.sortWithinPartitions("host", "wrapper").mapInArrow(
            merge_fn, host_wrappers.schema
        )
    return host_wrappers


def extract_main_text(pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of every page, one text block per line.

    Character references are decoded and whitespace is collapsed. The text includes the article's
    headline. Pages are parsed in full, however long or badly nested, and a null or empty page gives
    an empty text. A page with a null url or no host wrapper is evaluated on its own markup only.
    Ties between candidate articles go to the first. Duplicate rows are preserved, other columns are
    ignored, and empty input gives an empty result.
    """

    def extract_inline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_cached = lru_cache(_MAX_BUFFERED_HOSTS)(wrappers.load_wrapper)
        for batch in rebatch_by_bytes(batches, "html"):
            rows = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
            texts = [
                extract_page_text(html, wrapper and load_cached(wrapper))
                for html, wrapper in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    def extract_colocated(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            texts = []
            for html, serialized in zip(
                batch["html"].to_pylist(), batch["wrapper"].to_pylist()
            ):
                if serialized:
                    wrapper = wrappers.load_wrapper(serialized)
                else:
                    texts.append(extract_page_text(html, wrapper))
            page_rows = batch.select(["page_id", "url"]).filter(
                batch["wrapper"].is_null()
            )
            yield page_rows.append_column("text", pa.array(texts, pa.string()))

    schema = pages.select("page_id", "url").schema.add("text", "string")
    host_pages = _select_with_host(pages, "page_id", "url")
    all_wrappers = materialize(host_wrappers)
    is_large = F.octet_length("wrapper") > _MAX_INLINE_WRAPPER_BYTES
    large_wrappers = all_wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        return adaptive_join(host_pages, all_wrappers, ["host"], "left").mapInArrow(
            extract_inline, schema
        )
    wrapper_columns = {
        "is_large": is_large,
        "wrapper": F.when(~is_large, F.col("wrapper")),
    }
    joined = adaptive_join(
        host_pages, all_wrappers.withColumns(wrapper_columns), ["host"], "left"
    )
    inline_texts = joined.filter("is_large IS NOT TRUE").mapInArrow(
        extract_inline, schema
    )
    colocated = _colocate_with_wrappers(
        joined.filter("is_large").select(host_pages.columns), large_wrappers
    )
    return inline_texts.unionByName(colocated.mapInArrow(extract_colocated, schema))


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text of one page using its markup and, if given, its host's wrapper."""
    page = wrappers.build_page_wrapper(tokenize(html), keep_blocks=True)
    if wrapper:
        _copy_slot_stats(page, wrapper)
    _remove_boilerplate(page)
    article = _find_article(page)
    if not article.children:
        return ""
    _remove_trailing_records(article)
    body_slot = max(_iter_slots(article), key=_slot_weight)
    blocks = sorted(
        block
        for slot in _iter_content_slots(article, body_slot)
        for block in slot.blocks
    )
    return "\n".join(
        text for _, text in _find_preceding_headline(page, article) + blocks
    )


def _select_with_host(pages: DataFrame, *extra_columns: str) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    return pages.select(
        host.alias("host"), sanitize_text("html").alias("html"), *extra_columns
    )


def _colocate_with_wrappers(
    host_pages: DataFrame, host_wrappers: DataFrame
) -> DataFrame:
    """Hash each host's pages into buckets, each preceded by a row with the host's ``wrapper``."""
    bucket = F.pmod(
        F.xxhash64("page_id", "url"),
        F.lit(get_shuffle_partitions(host_pages.sparkSession)),
    )
    bucketed = host_pages.withColumn("run", bucket)
    wrapper_rows = (
        bucketed.select("host", "run")
        .distinct()
        .join(host_wrappers.hint("merge"), "host")
    )
    rows = bucketed.unionByName(wrapper_rows, allowMissingColumns=True).repartition(
        "host", "run"
    )
    return rows.sortWithinPartitions("host", "run", F.isnull("wrapper"))


def _rows(
    batches: Iterable[pa.RecordBatch], value_column: str
) -> Iterator[tuple[str, str]]:
    for batch in rebatch_by_bytes(batches, value_column):
        yield from zip(batch["host"].to_pylist(), batch[value_column].to_pylist())


def _merge_host_wrappers(
    host_wrappers: Iterable[tuple[str, Term]], final: bool = False
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host, flushing the buffer whenever it grows too large.

    The ``final`` merge flushes only between hosts, so input sorted by host gives one row per host.
    """
    buffer: dict[str, Term] = {}
    n_terms = 0

    def serialize_buffer() -> pa.RecordBatch:
        merged = (
            map(wrappers.without_one_offs, buffer.values())
            if final
            else buffer.values()
        )
        serialized = [wrappers.dump_wrapper(wrapper) for wrapper in merged]
        return pa.record_batch({"host": list(buffer), "wrapper": serialized})

    for row_number, (host, wrapper) in zip(count(1), host_wrappers):
        is_new = host not in buffer
        if (
            is_new
            and len(buffer) == _MAX_BUFFERED_HOSTS
            or n_terms > _MAX_BUFFERED_TERMS
            and (is_new or not final)
        ):
            yield serialize_buffer()
            buffer, n_terms = {}, 0
        buffer[host] = (
            wrappers.generalise(buffer[host], wrapper) if host in buffer else wrapper
        )
        if row_number % _SIZE_CHECK_INTERVAL == 0:
            n_terms = sum(1 for buffered in buffer.values() for _ in buffered.walk())
    if buffer:
        yield serialize_buffer()


def _copy_slot_stats(page: Term, wrapper: Term) -> None:
    """Copy slot statistics from the host's wrapper to the matching slots of the page."""
    stack = [(page, wrapper)]
    while stack:
        page_term, host_term = stack.pop()
        page_term.repeated |= host_term.repeated
        if page_term.tag == SLOT:
            page_term.count, page_term.chars, page_term.linked = (
                host_term.count,
                host_term.chars,
                host_term.linked,
            )
            page_term.hashes = host_term.hashes
        else:
            stack += _iter_matching_terms(page_term, host_term)


def _iter_matching_terms(
    page_term: Term, host_term: Term
) -> Iterator[tuple[Term, Term]]:
    if wrappers.is_unordered(host_term.children):
        for child in wrappers.flatten_groups(page_term.children):
            if match := wrappers.find_group_member(host_term.children[0], child.key):
                yield child, match
        return
    for page_child, host_child in wrappers.align(
        page_term.children, host_term.children
    ):
        if page_child and host_child:
            yield page_child, host_child
        elif page_child:
            host_terms_by_key = {
                term.key: term for term in wrappers.flatten_groups(host_term.children)
            }
            for child in wrappers.flatten_groups([page_child]):
                if child.key in host_terms_by_key:
                    yield child, host_terms_by_key[child.key]


def _compute_content_weights(root: Term) -> dict[Term, float]:
    """Estimate the amount of varied, non-link text under each term for a page like this one.

    Repeated records, such as comments, are down-weighted.
    """
    weights: dict[Term, float] = {}
    for term in reversed(list(root.walk())):
        if term.tag == SLOT:
            weights[term] = _slot_weight(term)
        else:
            discount = _RECORD_DISCOUNT if _is_record(term) else 1
            weights[term] = sum(map(weights.get, term.children)) * discount
    return weights


def _slot_weight(slot: Term) -> float:
    return (slot.chars - slot.linked) / slot.count * slot.variety * len(slot.blocks)


def _find_first_by_tag(root: Term, *tags: str) -> dict[Term, Term]:
    """Map each term to the first element in its subtree with one of the ``tags``, if any."""
    first_matches: dict[Term, Term] = {}
    for term in reversed(list(root.walk())):
        if term.tag in tags:
            first_matches[term] = term
        elif child_matches := [
            first_matches[child] for child in term.children if child in first_matches
        ]:
            first_matches[term] = child_matches[0]
    return first_matches


def _is_record(term: Term) -> bool:
    """Check for a repeated container with several children, excluding sections with subheadings."""
    if not (
        term.repeated
        and term.tag in ("div", "li", "article")
        and len(term.children) > 1
    ):
        return False
    first_child = term.children[0]
    return first_child.tag not in ("h2", "h3") or not all(
        map(_is_varied_text, _iter_slots(first_child))
    )


def _iter_slots(term: Term) -> Iterator[Term]:
    return (descendant for descendant in term.walk() if descendant.tag == SLOT)


def _is_varied_text(slot: Term) -> bool:
    return slot.variety > 0.5 and 2 * slot.linked <= slot.chars


def _first_block_index(term: Term) -> int:
    """Return the index of the first text block under ``term``."""
    return min(index for slot in _iter_slots(term) for index, _ in slot.blocks)


def _remove_boilerplate(page: Term) -> None:
    """Remove boilerplate elements, except an article's headline and its enclosing containers."""
    weights = _compute_content_weights(page)
    landmarks = _find_first_by_tag(page, "h1", "main")
    queue = [(page, False)]
    for term, in_article in queue:
        retained = []
        for child in term.children:
            if child.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
                child.names
            ):
                if not (child in landmarks and 2 * weights[child] > weights[page]):
                    if (
                        child in landmarks
                        and in_article
                        and "header" in (child.tag, *child.names)
                    ):
                        retained.append(landmarks[child])
                    continue
            retained.append(child)
            queue.append((child, in_article or child.tag == "article"))
        term.children = retained
    for term, _ in reversed(queue):
        term.children = [
            child for child in term.children if child.children or child.blocks
        ]


def _find_article(page: Term) -> Term:
    """Descend into the container with most of the content weight until it has prose siblings."""
    get_weight = _compute_content_weights(page).get
    for tag in ("main", "article"):
        candidate = max(
            (term for term in page.walk() if term.tag == tag),
            key=get_weight,
            default=None,
        )
        if candidate and get_weight(candidate) >= (1 - _DOMINANT_SHARE) * get_weight(
            page
        ):
            page = candidate
    while page.tag != "article" and (
        children := list(wrappers.flatten_groups(page.children))
    ):
        heaviest = max(children, key=get_weight)
        prose = [child for child in children if child.tag in PROSE_TAGS]
        has_varied_prose = any(
            slot.variety > 0.5 for child in prose for slot in _iter_slots(child)
        )
        if (
            has_varied_prose
            or heaviest in prose
            or get_weight(heaviest) < _DOMINANT_SHARE * get_weight(page)
        ):
            break
        # Treat repeated containers that hold only text as paragraphs.
        if (
            heaviest.repeated
            and page.tag != PAGE
            and all(c.tag == SLOT for c in heaviest.children)
        ):
            break
        page = heaviest
    return page


def _remove_trailing_records(article: Term) -> None:
    """Remove repeated records, such as unlabelled comments, that follow all the article's prose."""
    records, prose_slots, stack = set(), [], [article]
    while stack:
        for child in stack.pop().children:
            if child.tag != "li" and _is_record(child):
                records.add(child)
            elif child.tag == "p":
                prose_slots.extend(filter(_is_varied_text, _iter_slots(child)))
            else:
                stack.append(child)
    if records and sum(map(_slot_weight, prose_slots)) > sum(
        map(_compute_content_weights(article).get, records)
    ):
        last_prose_index = max(
            index for slot in prose_slots for index, _ in slot.blocks
        )
        trailing = {
            record
            for record in records
            if _first_block_index(record) > last_prose_index
        }
        for term in article.walk():
            term.children = [child for child in term.children if child not in trailing]


def _find_preceding_headline(page: Term, article: Term) -> list[tuple[int, str]]:
    """Return the last headline before the article, unless it has one or is an ``<article>``."""
    if article.tag == "article" or any(term.tag == "h1" for term in article.walk()):
        return []
    headlines = [
        slot for term in page.walk() if term.tag == "h1" for slot in _iter_slots(term)
    ]
    blocks = sorted(
        block for slot in filter(_is_varied_text, headlines) for block in slot.blocks
    )
    article_start = _first_block_index(article)
    return [(index, text) for index, text in blocks if index < article_start][-1:]


def _iter_content_slots(article: Term, body_slot: Term) -> Iterator[Term]:
    """Yield the article's slots, skipping link lists and static template text."""
    layout_tables = _find_layout_tables(article)
    stack = [(article, False, False)]
    while stack:
        term, in_prose, in_listing = stack.pop()
        if term.tag == SLOT:
            is_mostly_links = 2 * term.linked > term.chars
            is_template_text = (
                not in_listing
                and term.variety < _TEMPLATE_VARIETY_THRESHOLD * body_slot.variety
            )
            if in_prose or not (is_mostly_links or is_template_text):
                yield term
        elif term.tag != GROUP:
            in_prose = term.tag == "h1" or term.tag in PROSE_TAGS and not term.names
            in_listing = (
                in_listing or term.tag in LISTING_TAGS and term not in layout_tables
            )
        stack += [(child, in_prose, in_listing) for child in term.children]


def _find_layout_tables(article: Term) -> set[Term]:
    """Find tables used for layout, not data: those with a ``<p>`` or ``<h1>`` but no ``<th>``."""
    tables = {term for term in article.walk() if term.tag == "table"}
    if not tables:
        return tables
    return (
        tables & _find_first_by_tag(article, "h1", "p").keys()
    ) - _find_first_by_tag(article, "th").keys()
