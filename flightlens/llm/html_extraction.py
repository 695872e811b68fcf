"""Extract the main text of web pages using wrappers (site templates) learned from other pages on the same host."""

import json
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flightlens.functions.values import named
from flightlens.llm.frames import text_or_empty
from flightlens.llm.html_tree import parse_blocks
from flightlens.llm.tasks import prepare_tasks, release_memory
from flightlens.llm.wrappers import (
    Node,
    Slot,
    align,
    extract_article_text,
    assign_page_slots,
    is_content,
    serialize_layout,
    extract_site_articles,
    shape_of,
    slot_paths,
)
from flightlens.runtime import broadcast_if_small, store

PAGES_PER_BATCH = 48

_LAYOUT_KEY = ["host", "layout_digest"]
_PARSED_FIELDS = """tree string, layout string, layout_digest binary, page_digest binary,
    fillings array<struct<path: array<int>, digest: binary, n_chars: bigint, link_chars: bigint>>"""


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without ``www.``, or an empty string if it has no host."""
    return lower(
        regexp_extract(
            url, r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
        )
    )


def _digest(lines: Iterable[str]) -> bytes:
    return blake2b("\n".join(lines).encode(), digest_size=16).digest()


def _parse_page(html: str) -> dict:
    """Parse a page into its block tree, its layout and per-slot text statistics."""
    tree = parse_blocks(html)
    page = Node.of_page(tree)
    layout = serialize_layout(page.shape)
    paths = assign_page_slots(page)
    return {
        "tree": json.dumps(
            tree, ensure_ascii=False, check_circular=False, separators=(",", ":")
        ),
        "layout": layout,
        "layout_digest": _digest([layout]),
        "page_digest": _digest(leaf.text for leaf in page.leaves()),
        "fillings": [
            {
                "path": paths[slot],
                "digest": _digest(leaf.text for leaf in leaves),
                "n_chars": sum(len(leaf.text) for leaf in leaves),
                "link_chars": sum(leaf.link_chars for leaf in leaves),
            }
            for slot, leaves in page.fillings().items()
        ],
    }


def _extract_article(tree: str, contents: list[int] | None) -> dict:
    """Extract the article using per-slot ``contents``. If None (no host), treat the page as a single-page site."""
    if contents is None:
        return {"text": extract_site_articles([json.loads(tree)])[0]}
    page = Node.of_page(json.loads(tree))
    for slot, content in zip(assign_page_slots(page), contents, strict=True):
        slot.content = content
    return {"text": extract_article_text(page)}


def _map_pages(
    pages: DataFrame,
    func: Callable[..., dict],
    input_cols: list[str],
    result_ddl: str,
    cohort_pages: int,
) -> DataFrame:
    """Replace ``input_cols`` with the fields returned by ``func``, processing ``cohort_pages`` rows at a time."""
    passthrough_schema = pages.drop(*input_cols).schema
    result_schema = StructType.fromDDL(result_ddl)
    record_type = to_arrow_type(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for start in range(0, len(batch), cohort_pages):
                chunk = batch.slice(start, cohort_pages)
                records = map(func, *(chunk[name].to_pylist() for name in input_cols))
                results.append(pa.array(list(records), record_type))
            columns = (
                batch.select(passthrough_schema.names).columns
                + pa.concat_arrays(results).flatten()
            )
            yield pa.record_batch(
                columns, passthrough_schema.names + result_schema.names
            )
        release_memory()

    prepare_tasks(pages.sparkSession)
    return pages.mapInArrow(
        map_batches, StructType([*passthrough_schema, *result_schema])
    )


def _align_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align layouts, pre-sorted by host, to their host's wrapper. Wrappers persist across batches and hold no text."""
    current_host = None
    for batch in batches:
        slots = []
        for host, layout in zip(batch["host"].to_pylist(), batch["layout"].to_pylist()):
            if host != current_host:
                current_host, wrapper, slot_ids = host, Slot("page"), {}
            alignment = align(shape_of(layout), wrapper)
            slots.append(
                [
                    slot_ids.setdefault(slot, len(slot_ids))
                    for slot in slot_paths(alignment)
                ]
            )
        yield batch.select(_LAYOUT_KEY).append_column(
            "slots", pa.array(slots, pa.list_(pa.int32()))
        )


def _map_layouts_to_slots(parsed: DataFrame) -> DataFrame:
    """Map the parts of each distinct layout to ``slots`` in its host's wrapper, aligning the longest layouts first."""
    layouts = parsed.select(*_LAYOUT_KEY, "layout").distinct().repartition("host")
    sorted_layouts = layouts.sortWithinPartitions(
        "host", length("layout").desc(), "layout"
    )
    return sorted_layouts.mapInArrow(
        _align_layouts, "host string, layout_digest binary, slots array<int>"
    )


def _aggregate_slot_contents(parsed: DataFrame, layout_slots: DataFrame) -> DataFrame:
    """Sum the content characters in each slot's subtree over its host's distinct pages, omitting slots with none."""
    first_page = F.min(struct("layout", "layout_digest", "fillings")).alias("page")
    pages = (
        parsed.groupBy("host", "page_digest")
        .agg(first_page)
        .select("host", "page.layout_digest", "page.fillings")
    )
    page_counts = parsed.groupBy("host").agg(
        count_distinct("page_digest").alias("n_pages")
    )
    char_sums = [F.sum(name).alias(name) for name in ("n_chars", "link_chars")]
    return (
        pages.join(layout_slots, _LAYOUT_KEY)
        .select("host", "slots", inline("fillings"))
        .withColumn("path", transform("path", lambda part: col("slots")[part]))
        .groupBy("host", "path", "digest")
        .agg(count("*").alias("n_equal"), *char_sums)
        .groupBy("host", "path")
        .agg(
            F.max("n_equal").alias("n_agreeing"),
            F.sum("n_equal").alias("n_filled"),
            *char_sums
        )
        .join(page_counts, "host")
        .where(
            is_content(
                *map(
                    col, ("n_agreeing", "n_filled", "n_pages", "n_chars", "link_chars")
                )
            )
        )
        .select("host", explode("path").alias("slot"), "n_chars")
        .groupBy("host", "slot")
        .agg(F.sum("n_chars").alias("content"))
    )


def _collect_layout_contents(parsed: DataFrame) -> DataFrame:
    """Collect per-slot content lengths into an ordered ``contents`` array for each distinct host and layout."""
    layout_slots = broadcast_if_small(_map_layouts_to_slots(parsed))
    parts = layout_slots.select(*_LAYOUT_KEY, posexplode("slots").alias("part", "slot"))
    joined = parts.join(
        _aggregate_slot_contents(parsed, layout_slots), ["host", "slot"], "left"
    ).fillna(0, "content")
    sorted_parts = sort_array(collect_list(struct("part", "content")))
    return joined.groupBy(*_LAYOUT_KEY).agg(sorted_parts["content"].alias("contents"))


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = PAGES_PER_BATCH,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Extract each row's article, returning ``page_id``, ``url``, ``text`` (one block per line) and ``n_chars``.

    Pages are parsed without a shuffle and their block trees are materialized. A single task aligns a host's distinct
    layouts to its wrapper, Spark aggregates each slot's text over all of the host's pages, and the results are joined
    back. Each task deserializes ``cohort_pages`` pages at a time; neither this nor the batch size affects the output.

    Null or empty HTML produces an empty string. A page with no host, or with fewer than two other distinct pages on
    its host, has no template and falls back to markup and link density. Duplicate rows each produce an output row but
    count only once when learning the template. Other columns are ignored.
    """
    input_df = pages.select(
        named(key).alias("page_id"),
        named(url).cast("string").alias("url"),
        extract_host(text_or_empty(url)).alias("host"),
        make_valid_utf8(text_or_empty(html)).alias("html"),
    )
    parsed = store(
        _map_pages(input_df, _parse_page, ["html"], _PARSED_FIELDS, cohort_pages)
    )
    contents = broadcast_if_small(
        _collect_layout_contents(parsed.where(col("host") != ""))
    )
    joined = parsed.join(contents, _LAYOUT_KEY, "left").select(
        "page_id", "url", "tree", "contents"
    )
    extracted = _map_pages(
        joined, _extract_article, ["tree", "contents"], "text string", cohort_pages
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
