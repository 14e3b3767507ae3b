"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size",
    "content",
    "row",
    "digest",
    "key",
    "copies",
    "kept",
    "start",
    "score",
    "block",
    "a.b",
)
SYLLABLES = {
    "en": ("th", "er", "on", "ing", "wh", "ea", "st", "ly"),
    "de": ("sch", "ung", "ä", "keit", "tz", "ei", "ver", "ß"),
    "ko": ("가", "는", "을", "서", "니", "다", "고", "울"),
}


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and IDs, and special characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "x"),
        (904, generate_text("long", 60_000)),
        (905, "a" * 70_000),
        (906, "\x00" * 300),
        (907, "\U0001f600 É é ß\u0085" * 40),
        (908, generate_text("twice", 60)),
        (908, generate_text("twice", 60)),
        (908, generate_text("same id", 60)),
        (None, generate_text("no id", 60)),
        (None, generate_text("twice", 60)),
        (None, None),
        (-5, generate_text("negative", 30)),
        (2**62, generate_text("negative", 30)),
    ]


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def create_documents_df(spark, rows: list[tuple], num_partitions: int = 3):
    return spark.createDataFrame(to_arrow_table(rows)).repartition(num_partitions)


def write_documents(data_dir, rows: list[tuple]) -> str:
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
        ).to_pylist()
    ]


def assert_same_rows(actual_df, expected_rows) -> None:
    actual = Counter(map(tuple, actual_df.collect()))
    expected = Counter(map(tuple, expected_rows))
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def id_order(doc_id: int | None) -> tuple:
    return (doc_id is None, doc_id)


def min_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row_idx} for row_idx in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row_idx in merged:
                components[row_idx] = merged
    return [
        min((ids[row_idx] for row_idx in members), key=id_order)
        for members in components
    ]
