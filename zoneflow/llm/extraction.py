"""Extract the main text of web pages using wrappers learned from all pages of the same host.

Alignment does not shuffle pages. Each task merges pages with the same host and wrapper expression into a partial
wrapper. Partial wrappers are aligned within slices of the host, then across slices. A skewed host with a third of all
pages is therefore still spread over many tasks, and the alignment order does not depend on the partitioning.

A wrapper keeps statistics for every node that recurs on its host, with no size limit. A node is *private* if no other
page has the same tag path. Its statistics can be recomputed from its own page, so it is not stored. This keeps
wrappers small for hosts that generate new class names for every page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import groupby, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
)

from zoneflow.llm.article import extract_article_text
from zoneflow.llm.markup import parse_page
from zoneflow.llm.tasks import sanitize_text
from zoneflow.llm.wrappers import (
    WrapperNode,
    from_json,
    generalize,
    get_path_hashes,
    to_json,
    prune_paths,
    build_wrapper,
)
from zoneflow.operators.joins import join_salted
from zoneflow.sources.scratch import materialize, materialize_result

_SLICES_PER_HOST = 256
_BATCH_SIZE = 1000
_SHAPE_SCHEMA = "host string, shape long, wrapper string, pages long, paths array<long>"


def extract_host(url: str) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    return coalesce(
        lower(regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)),
        lit(""),
    )


def learn_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return a materialized table with one ``wrapper`` per ``host``, covering all nodes shared by two or more pages."""
    pages_with_host = pages.select(
        extract_host(url).alias("host"), sanitize_text(html).alias("html")
    )

    def build_host_wrappers() -> DataFrame:
        shapes = materialize(
            pages_with_host.mapInArrow(_build_partial_wrappers, _SHAPE_SCHEMA),
            "page-shapes",
        )
        with_private_paths = shapes.join(
            _private_paths(shapes), ["host", "shape"], "left"
        )
        sliced = with_private_paths.withColumn(
            "slice", pmod("shape", lit(_SLICES_PER_HOST))
        )
        by_slice = _merge_wrappers(sliced, ["host", "slice"], "shape")
        return _merge_wrappers(
            by_slice.withColumn("private", lit(None).cast("array<long>")),
            ["host"],
            "slice",
        )

    return materialize_result(pages.sparkSession, build_host_wrappers, "wrappers")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame,
    url: str = "url",
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add each page's article text: its decoded blocks in document order, with whitespace collapsed to single spaces.

    The whole page is parsed, even if it is very long or malformed. Pages with no article, or with null or empty HTML,
    get an empty string. If the host has no wrapper, extraction uses the page alone. Every input row produces one output
    row, including duplicates, and empty input gives empty output. Other columns are preserved, except that an existing
    ``output`` column is overwritten.
    """
    pages_with_host = pages.select(
        struct("*").alias("page"), extract_host(url).alias("host")
    )
    article = arrow_udf(_extract_articles, "string")(
        sanitize_text(col("page")[html]), "wrapper"
    )
    joined = join_salted(pages_with_host, wrappers, ["host"], "left")
    return joined.select(col("page").withField(output, article).alias("page")).select(
        "page.*"
    )


def _rows(*columns: pa.Array) -> Iterator[tuple]:
    """Lazily iterate over Arrow columns as row tuples of Python values."""
    return zip(
        *((value.as_py() for value in column) for column in columns), strict=True
    )


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one wrapper per host and wrapper expression for each chunk of up to ``_BATCH_SIZE`` pages."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            partials: dict[tuple[str, int], WrapperNode] = {}
            for host, html in _rows(*batch.slice(start, _BATCH_SIZE).columns):
                wrapper = build_wrapper(parse_page(html))
                key = host, xxhash.xxh3_64_intdigest(str(wrapper).encode()) >> 1
                partials[key] = (
                    generalize(partials[key], wrapper) if key in partials else wrapper
                )
            hosts, shapes = zip(*partials, strict=True)
            wrappers = partials.values()
            yield pa.record_batch(
                {
                    "host": hosts,
                    "shape": shapes,
                    "wrapper": list(map(to_json, wrappers)),
                    "pages": [wrapper.count for wrapper in wrappers],
                    "paths": pa.array(
                        [list(get_path_hashes(wrapper)) for wrapper in wrappers],
                        pa.list_(pa.int64()),
                    ),
                }
            )


def _private_paths(shapes: DataFrame) -> DataFrame:
    """Collect the ``private`` paths (those found on only one page) for each host and shape that has any."""
    paths = shapes.select("host", "shape", "pages", explode("paths").alias("path"))
    path_counts = paths.groupBy("host", "path").agg(
        F.sum("pages").alias("pages"), F.min("shape").alias("shape")
    )
    return (
        path_counts.filter(col("pages") == 1)
        .groupBy("host", "shape")
        .agg(collect_list("path").alias("private"))
    )


def _merge_wrappers(
    wrappers: DataFrame, keys: Sequence[str], sort_col: str
) -> DataFrame:
    """Prune private paths and merge the wrappers for each key, streaming so that only two are in memory at a time."""

    def merge_group(rows: Iterator[tuple]) -> str:
        wrapper = None
        for _, group in groupby(rows, lambda row: row[len(keys)]):
            pruned = (
                prune_paths(from_json(wrapper_json), set(private or ()))
                for *_, wrapper_json, private in group
            )
            merged = reduce(generalize, pruned)
            wrapper = generalize(wrapper, merged) if wrapper else merged
        return to_json(wrapper)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(*batch.columns))
        results = (
            (*key, merge_group(group))
            for key, group in groupby(rows, lambda row: row[: len(keys)])
        )
        while chunk := list(islice(results, _BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), [*keys, "wrapper"])

    sorted_df = (
        wrappers.select(*keys, sort_col, "wrapper", "private")
        .repartition(*keys)
        .sortWithinPartitions(*keys, sort_col)
    )
    return sorted_df.mapInArrow(
        merge_partition, sorted_df.drop(sort_col, "private").schema
    )


def _extract_articles(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    load_wrapper = lru_cache(maxsize=256)(from_json)

    def extract_article(html: str, wrapper_json: str | None) -> str:
        page_wrapper = build_wrapper(parse_page(html))
        return extract_article_text(
            generalize(load_wrapper(wrapper_json), page_wrapper)
            if wrapper_json and load_wrapper(wrapper_json).groups
            else page_wrapper
        )

    for columns in batches:
        rows = _rows(*columns)
        while texts := [extract_article(*row) for row in islice(rows, _BATCH_SIZE)]:
            yield pa.array(texts, pa.string())
