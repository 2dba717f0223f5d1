"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row words kept score label length host digest document others piece a.b".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as empty."""
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int = 80, vocab_size: int = 50_000) -> str:
    """Generate `num_words` synthetic words in a sequence unique to the seed."""
    return " ".join(
        f"w{x:x}" for x in random.Random(seed).choices(range(vocab_size), k=num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return spark.createDataFrame(_make_documents_table(rows)).repartition(2)


def make_edge_case_rows() -> list[tuple]:
    """Build edge cases: nulls, empty and huge texts, all duplicate types, and special characters."""
    shared_text = generate_text(1000, 60)
    long_text = generate_text(1001, 30_000)
    return [
        *(
            (doc_id, generate_text(doc_id), f"host{doc_id % 3}")
            for doc_id in range(10, 40)
        ),
        *(
            (n, f"{generate_text(n)} {shared_text}\n{generate_text(7 * n, 9)}")
            for n in (40, 41, 42)
        ),
        (1, None, None),
        (2, "", "host0"),
        (3, " \t\r\n\v\f ", ""),
        (None, None, "host1"),
        (None, generate_text(10), "host1"),
        (None, generate_text(50), "host1"),
        *[(4, generate_text(51), "host2")] * 3,
        (5, generate_text(52), "host2"),
        (5, generate_text(53), None),
        (5, generate_text(52).replace(" ", " \n"), "host2"),
        (-6, generate_text(11).replace(" ", "\t"), "host0"),
        (7, generate_text(12).upper(), "host0"),
        (50, long_text, "host0"),
        (51, f"{long_text} the end", "host1"),
        (52, "la " * 400, "host1"),
        (53, "la " * 20, "host1"),
        (54, "x" * 20_000, "host1"),
        (55, "one", "host1"),
        (56, "Two WORDS", "host1"),
        (
            57,
            "ÄÖ İß ǅ\xa0a b\x1cc\x00d \U0001f600 日本語 ١٢٣ it's we'll <|endoftext|>",
            "é",
        ),
        (58, "same line\nsame line\n \n \nsame line\r\n#*$%&|<> a b c a b c", "host2"),
        (
            59,
            f"{generate_text(59)}\nMIT License; CC-BY and the GNU General\nPublic License é",
            "host2",
        ),
        (2**62, f"{generate_text(60)} you stupid idiot", "host2"),
    ]


def write_corpus(output_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    """Write ``documents`` (with conflicting extra columns) and ``labels``; return the directory."""
    table = _make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    labels_table = pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
    )
    pq.write_table(labels_table, output_dir / "labels.parquet")
    return str(output_dir)


def read_texts(data_dir: str) -> list[tuple[int | None, str | None]]:
    """Read ``(doc_id, text)`` for each document in `data_dir`."""
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


def _make_documents_table(rows: list[tuple]) -> pa.Table:
    records = (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    with_n_chars = [
        {**row, "n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(with_n_chars, DOCUMENTS_SCHEMA)
