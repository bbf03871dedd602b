"""Synthetic test documents, benchmark items and pages, including malformed inputs."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.tables import local_table

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept words lines original host path bucket count n_dropped language label root length"
).split()


def words(seed: object, n: int) -> list[str]:
    """Generate ``n`` deterministic random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]


def generate_text(seed: object, n: int) -> str:
    return " ".join(words(seed, n))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return local_table(spark, enumerate(texts), "doc_id long, text string")


SHARED_LINE = "Subscribe to our newsletter, dear reader"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "12345 !!!",
    "one",
    "One  two",
    "one\ntwo",
    "É é K İ ß\u00a0x\u2003y 😀",
    "nul\x00inside \x1c\x85 <|endoftext|> <|ENDOFTEXT|> e\u0301 don't",
    "MIT License. mit\nlicense mit licensed; GNU General-Public LICENSE apache apache license",
    f"{SHARED_LINE}\nfirst\n{SHARED_LINE}",
    f"second\n \t{SHARED_LINE.upper()}\r\n",
    f"{SHARED_LINE}\n{SHARED_LINE}",
    *["é" * 19 + "\n" + "é" * 20] * 3,
    "x" * 5000,
    "again " * 500,
    f"{generate_text('long', 12_000)} {generate_text('item', 20).upper()}",
    f"{generate_text('long', 12_000)} {generate_text('item', 19)} other",
    f"{generate_text('item', 13)}, short item",
]

EDGE_CASE_BENCHMARK_ITEMS = [
    None,
    "",
    "?!",
    "one",
    "Short, item!",
    *[generate_text("item", 20)] * 2,
    "again " * 15,
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "https://",
    "https://com",
    "https://com/",
    "HTTP://WWW.Example.COM/en/a?b=/c#d",
    "https://a.www.example.com/en/",
    "https://awww.example.com/en/",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://example.com/en",
    "https://example.com?x=://other.net/es/",
    "https://example.net:80/es/",
    "https://É.example..net/fr/\nnext line",
    "https://" + "a." * 3000 + "net/es/" + "b" * 9000,
]

EDGE_CASE_PAGES = [
    None,
    "",
    "plain text",
    "<p>cut <b",
    "<![x]><p>&#" + "9" * 5000 + ";",
    "<div>" * 3000 + "deep",
]


def write_tables(source: str, target: Path, keep_rows: bool = True) -> str:
    """Copy tables with edge-case rows and conflicting columns, or schemas only if not ``keep_rows``."""
    edge_case_rows = {
        "documents": [
            {"doc_id": 2**40 + n if n % 2 else -1 - n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "benchmark": [
            {"item_id": 95 + n, "text": text}
            for n, text in enumerate(EDGE_CASE_BENCHMARK_ITEMS)
        ],
        "pages": [
            {
                "page_id": -1 - n,
                "url": url,
                "html": EDGE_CASE_PAGES[n % len(EDGE_CASE_PAGES)],
            }
            for n, url in enumerate(EDGE_CASE_URLS)
        ],
    }
    for name, rows in edge_case_rows.items():
        source_table = pq.read_table(f"{source}/{name}.parquet")
        table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.array(["extra"] * len(table)))
        pq.write_table(table if keep_rows else table[:0], target / f"{name}.parquet")
    return str(target)
