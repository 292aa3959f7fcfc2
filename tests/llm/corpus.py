"""Small test corpora. All words and texts, including the corrupted ones, are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

SYLLABLES = {
    "aa": "ba de fi go hu ka le mi no pu ra se ti vo".split(),
    "bb": "sch ung eit ach ör ün pf tz ei".split(),
    "cc": "ла но ри ст ва ко же ды".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_id _check _row _rank hash rank size key group count digest label score chosen found kept lot "
    "shard slot start length offset contaminated lang_pred a.b"
).split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, empty and very long texts, repeated IDs, and exact and near duplicates."""
    document = generate_text(1, 120)
    passage = generate_text(2, 60)
    return [
        (1, document),
        (2, document),
        (3, document.replace(" ", " \n", 5)),
        (4, document.upper()),
        (5, replace_words(document, 60)),
        (6, f"{generate_text(3, 80)} {passage} {generate_text(4, 30)}"),
        (7, f"{passage}\t{generate_text(5, 200)}"),
        (8, None),
        (9, None),
        (10, ""),
        (11, " \t\r\n\x0b\x0c"),
        (12, "two words"),
        (13, "Two  WORDS"),
        (14, "É é İ ß 漢字 😀 a b c\x1cd \x00 é"),
        (15, "again " * 300),
        (16, "z" * 9_000),
        (17, generate_text(6, 60_000)),
        (18, generate_text(7, 90)),
        (18, generate_text(7, 90)),
        (19, generate_text(8, 70)),
        (19, generate_text(9, 70)),
        (-20, generate_text(10, 50, "cc")),
        (2**62, generate_text(10, 50, "cc") + " ещё"),
        (None, document),
        (None, generate_text(11, 70)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, clashing: bool = False
) -> DataFrame:
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    docs_df = spark.createDataFrame(table)
    return (
        docs_df.select(
            "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else docs_df
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(
        map(
            tuple,
            rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows,
        )
    )
