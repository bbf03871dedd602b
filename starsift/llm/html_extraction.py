"""Extract the main text of web pages using wrappers induced from pages on the same host."""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.llm.batches import ROW_OVERHEAD_BYTES, iter_chunks
from starsift.llm.page_outline import Node, outline
from starsift.llm.url_filter import extract_host
from starsift.llm.wrappers import SiteWrapper, extract_articles
from starsift.plans.joins import join_lookup_table, estimate_row_bytes
from starsift.plans.staging import stage

MAX_CHARS_AT_ONCE = 8 * 2**20

# Rows with their HTML replaced by a digest, and a mapping from digest to parsed tree.
PageBatch = tuple[list[dict], dict[bytes, Node]]


def _pieces(pages: Iterable[dict]) -> Iterator[PageBatch]:
    """Parse pages in size-limited batches to bound memory usage."""
    rows, trees, n_chars = [], {}, 0
    for page in pages:
        if n_chars >= MAX_CHARS_AT_ONCE:
            yield rows, trees
            rows, trees, n_chars = [], {}, 0
        digest = sha256(page["html"].encode()).digest()
        if digest not in trees:
            trees[digest] = outline(page["html"])
        rows.append(page | {"html": digest})
        n_chars += len(page["html"]) + ROW_OVERHEAD_BYTES
    yield rows, trees


def _extract_per_page(
    pieces: Iterable[PageBatch],
) -> Iterator[tuple[list[dict], dict[bytes, str]]]:
    for rows, trees in pieces:
        yield rows, {
            digest: extract_articles([tree])[0] for digest, tree in trees.items()
        }


def _extract_with_shared_wrapper(
    pieces: Iterable[PageBatch],
) -> Iterator[tuple[list[dict], dict[bytes, str]]]:
    """Fit one wrapper on all batches and extract their text. All but the last can spill to disk."""
    wrapper, last_batch, n_spilled = SiteWrapper(), None, 0
    with SpooledTemporaryFile(MAX_CHARS_AT_ONCE) as spill_file:
        for rows, trees in pieces:
            if last_batch:
                pickle.dump(last_batch, spill_file)
                n_spilled += 1
            last_batch = rows, trees
            for entry in trees.items():
                wrapper.learn(*entry)

        def replay_batches() -> Iterator[PageBatch]:
            spill_file.seek(0)
            yield from (pickle.load(spill_file) for _ in range(n_spilled))
            yield last_batch

        for _, trees in replay_batches():
            for entry in trees.items():
                wrapper.weigh(*entry)
        for rows, trees in replay_batches():
            yield rows, {
                digest: wrapper.main_text(digest, tree)
                for digest, tree in trees.items()
            }


def _extract_partition(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pages = (row for chunk in iter_chunks(batches, "html") for row in chunk.to_pylist())
    for (host, _), group in groupby(pages, itemgetter("host", "salt")):
        extract = _extract_with_shared_wrapper if host else _extract_per_page
        for rows, texts in extract(_pieces(group)):
            output_rows = [row | {"text": texts[row["html"]]} for row in rows]
            yield pa.RecordBatch.from_pylist(output_rows, schema)


def extract_main_text(
    pages: DataFrame,
    *,
    pages_per_wrapper: int = 64,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one block per line.

    Each host's pages are salted into groups of about ``pages_per_wrapper``, which distributes large
    hosts across tasks. Each group induces its own wrapper from all its pages, regardless of length.

    Null or empty HTML yields empty text, and long or malformed HTML is parsed in full. Pages whose
    URL is null or has no host are extracted using only their own markup. Ties between article
    candidates resolve to the first. All rows are returned, including duplicates and rows with a
    null id, and duplicate pages do not cause their text to be classified as boilerplate. Extra
    columns are ignored, and empty input returns no rows.
    """
    pages_with_host = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    ).withColumn("host", extract_host(F.col("url")))
    n_salts = F.ceil(F.count("*") / pages_per_wrapper).alias("n_salts")
    large_hosts = stage(
        pages_with_host.groupBy("host").agg(n_salts).where(F.col("n_salts") > 1)
    )
    n_bytes = large_hosts.agg(F.sum(estimate_row_bytes(large_hosts))).first()[0] or 0
    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("n_salts", F.lit(1)))

    schema = (
        pages_with_host.select("page_id", "url")
        .schema.toNullable()
        .add("text", "string")
    )
    extract = partial(_extract_partition, schema=to_arrow_schema(schema))
    return (
        join_lookup_table(pages_with_host, large_hosts, "host", n_bytes)
        .select(*pages_with_host.columns, salt.alias("salt"))
        .repartition("host", "salt")
        .sortWithinPartitions("host", "salt", "page_id", "url")
        .mapInArrow(extract, schema)
    )
