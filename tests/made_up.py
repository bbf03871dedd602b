"""Test data builders. All reviews, files and scores are synthetic, including malformed ones."""

import datetime
from collections.abc import Iterable
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schema import REVIEW_COLUMNS, REVIEW_HEADER, REVIEW_SCHEMA

TABLES = (
    "reviews",
    "review_lines",
    "file_manifest",
    "review_feed",
    "score_log",
    "model_weights",
    "stop_words",
)

NOON = datetime.datetime(2015, 11, 5, 12, tzinfo=datetime.timezone.utc)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "😀",
    "Café 😀 OK",
    "é K İ ß",
    "Don't buy.<br />So-so",
    "a`b c_d",
    "one\ntwo\tthree\r\nfour\x00five\x7fsix",
    "It is not good,  not GOOD ",
    "the and of",
    " nAn ",
    "Na😀N",
    "NaN\n",
    "42",
    " -1.5e3 ",
    "4★2",
    '"quoted" \\ back\\slash',
    "￿ before the emoji in code point order",
    "skies dying generously communism yyy sayings " * 400 + "finale",
    "x" * 3000 + "ations",
]

EDGE_CASE_RATINGS = [
    *(
        None,
        "",
        " 5",
        "5 ",
        "4.0",
        "3",
        "3.5",
        "+2",
        ".5",
        "5.",
        "1e0",
        "0",
        "-0",
        "-1",
        "7",
    ),
    *(
        "NaN",
        "Infinity",
        "1e999",
        "5f",
        "0x5",
        "1_0",
        "5\n",
        "\t5",
        "٥",
        "N",
        "2011-04-09",
    ),
]


def review(review_id: str = "R1", **overrides: object) -> dict:
    """Build a review record from default values and the given overrides."""
    return {
        "marketplace": "US",
        "customer_id": 1,
        "review_id": review_id,
        "product_id": "P1",
        "product_parent": 10,
        "product_title": "Kettle",
        "product_category": "Kitchen",
        "star_rating": "5",
        "helpful_votes": 0,
        "total_votes": 0,
        "vine": "N",
        "verified_purchase": "Y",
        "review_headline": "Fine",
        "review_body": "Works well",
        "review_date": datetime.date(2014, 5, 6),
    } | overrides


def delivery(
    delivery_id: int, review_id: str = "R1", hours: float = 0, **overrides: object
) -> dict:
    """Build a review change record timestamped ``hours`` after ``NOON``."""
    changed_at = NOON + datetime.timedelta(hours=hours)
    return {"delivery_id": delivery_id, "changed_at": changed_at} | review(
        review_id, **overrides
    )


def score(
    score_id: int,
    probability: float | None,
    star_rating: int | None,
    model_name: str = "m",
    review_id: str = "R1",
    hours: float = 0,
) -> dict:
    """Build a score log record timestamped ``hours`` after ``NOON``."""
    return {
        "score_id": score_id,
        "scored_at": NOON + datetime.timedelta(hours=hours),
        "model_name": model_name,
        "review_id": review_id,
        "star_rating": star_rating,
        "probability": probability,
    }


def line(review_id: str = "R1", **overrides: object) -> str:
    """Build a review and format it as a TSV export line."""
    fields = review(review_id, **overrides)
    return "\t".join(
        "" if fields[name] is None else str(fields[name]) for name in REVIEW_COLUMNS
    )


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = REVIEW_SCHEMA
) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = REVIEW_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a Spark schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def _edge_case_reviews() -> list[dict]:
    categories = cycle([None, "", "kitchen", "Kitchen ", "😀", "￿", "Kitchen"])
    votes = cycle([None, -1, 0, 1, 3, 70_000])
    cases = [
        *({"review_body": text, "review_headline": text} for text in EDGE_CASE_TEXTS),
        *({"star_rating": rating} for rating in EDGE_CASE_RATINGS),
        *({name: None} for name in REVIEW_COLUMNS if name != "review_id"),
        {"review_date": datetime.date(2004, 12, 31)},
        {"review_date": datetime.date(2005, 1, 1)},
        {
            "star_rating": "2.5",
            "helpful_votes": None,
            "review_body": "",
            "product_parent": 11,
        },
        {"star_rating": "3.25", "product_category": "Alone", "helpful_votes": 1},
    ]
    rows = [
        review(f"A{n}", product_category=next(categories), helpful_votes=next(votes))
        | overrides
        for n, overrides in enumerate(cases)
    ]
    return (
        rows + rows[::5] + [review("COPY", review_date=datetime.date(2015, 12, 1))] * 12
    )


def _edge_case_lines() -> dict[str, list[str]]:
    quoted = [
        '"open',
        '"closed"',
        '""',
        '"',
        '"a"b',
        '"a""b"',
        '"a" ',
        'a"b',
        '"a\tb"',
        "\\",
    ]
    numbers = ["+3", "-3", " 3", "3.0", "007", "1,204", "2147483648", "9" * 20, "٣"]
    dates = [
        "2013-02-30",
        "2012-02-29",
        "2013-2-3",
        "0000-01-01",
        "2013-02-03 ",
        "1500-02-29",
    ]
    return {
        "odd [1] 100%+é.tsv": [
            "",
            " \t ",
            REVIEW_HEADER,
            REVIEW_HEADER,
            *(line(product_title=text) for text in quoted),
            *(
                line(product_title='"open', review_headline=text)
                for text in ('9"', '9" wide')
            ),
            *(line(customer_id=text, helpful_votes=text) for text in numbers),
            *(line(review_date=text) for text in dates),
            *(line(**{name: None}) for name in REVIEW_COLUMNS),
            line(marketplace="#"),
            line() + "\tsurplus",
            "short\t1",
            "\t\t",
        ],
        "no header.tsv": [line("FIRST"), line("SECOND")],
        "blank.tsv": ["", "  "],
        "_underscore.tsv": [
            REVIEW_HEADER,
            "\x0c",
            "",
            "\x1a",
            line(review_body="lone\rreturn"),
        ],
        ".dot.tsv": ["\x0b", REVIEW_HEADER, line(), line(star_rating="6")],
        "at 10:30.tsv": [REVIEW_HEADER, line()],
    }


def edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows keyed by table name."""
    reviews = _edge_case_reviews()
    versions = [
        row | {"delivery_id": -n, "changed_at": NOON}
        for n, row in enumerate(reviews, 1)
    ]
    probs = [
        None,
        float("nan"),
        -0.1,
        -0.0,
        0.0,
        0.1,
        0.29,
        0.5,
        0.57,
        0.58,
        0.999,
        1.0,
        1.1,
    ]
    scores = [
        score(-1000 * m - 10 * n - s - 1, prob, stars, model, f"A{n % 4}", hours=s % 2)
        for m, model in enumerate(["edge", "Edge", "😀"])
        for n, prob in enumerate(probs[m:])
        for s, stars in enumerate([None, 3, 1] if m == 2 else [None, 3, 4, 5])
    ]
    lines = [
        (name, text) for name, texts in _edge_case_lines().items() for text in texts
    ]
    manifest_files = [
        *_edge_case_lines(),
        "no header.tsv",
        "NO HEADER.TSV",
        " blank.tsv",
        "*.tsv",
        "",
        None,
    ]
    return {
        "reviews": reviews,
        "review_feed": versions + versions[::3],
        "score_log": scores + scores[::4],
        "review_lines": [
            {"line_id": 10**9 + 3 * n, "file_name": name, "line_text": text}
            for n, (name, text) in reversed(list(enumerate(lines)))
        ],
        "file_manifest": [
            {"file_name": name, "remark": 'a "note",\non two lines'}
            for name in manifest_files
        ],
        "model_weights": [
            {"feature": feature, "weight": 0.25}
            for feature in (
                "category=",
                "token=",
                "token=#intercept",
                "#intercept",
                "finale",
            )
        ],
        "stop_words": [{"word": "WELL"}, {"word": "oK"}],
    }


def write_tables(
    source: str, target: Path, keep_rows: bool = True, **extra_rows: list[dict]
) -> str:
    """Copy the source tables, or only their schemas, appending ``extra_rows`` by table name."""
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        parts = [table, extra_table] if keep_rows else [extra_table]
        pq.write_table(pa.concat_tables(parts), target / f"{name}.parquet")
    return str(target)


def write_edge_case_tables(source: str, target: Path) -> str:
    """Copy the source tables and append the edge-case rows."""
    return write_tables(source, target, **edge_case_rows())
