"""Synthetic corpora and plain Python reference helpers for verifying results."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}),
}


def prose(seed: object, length: int, letters: str = "abcdefghiklmnoprstu") -> list[str]:
    """Generate a random word sequence that is almost certainly unique to ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def read_table_columns(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``folder`` as row tuples."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each node's connected component. ``edges`` are index pairs."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
