"""Small synthetic corpora for tests."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ña kü".split()


def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def sample(name):
    return pq.read_table(f"{sample_dir()}/{name}.parquet").to_pylist()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(count)]


def generate_text(seed, count=80):
    """Generate synthetic text in which every fourth word is a stop word."""
    tokens = generate_words(seed, count)
    return " ".join("the" if i % 4 == 3 else word for i, word in enumerate(tokens))


def make_documents_table(rows):
    """Build a documents table from ``(doc_id, text[, source])`` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def to_partitioned_df(spark, table, extra_columns=()):
    """Create a three-partition DataFrame, adding ``extra_columns`` to test name collisions."""
    for name in extra_columns:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table).repartition(3)


def data_dir(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def collect_records(df):
    return df.toArrow().to_pylist()
