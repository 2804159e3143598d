import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import SCHEMAS


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes a folder of corpus tables from tuples of their leading columns.

    Omitted tables are empty. Every table also gets extra columns whose names collide with the
    operators' internal columns.
    """

    def write_corpus(**tables: list[tuple]) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            table = pa.Table.from_pylist(rows, schema)
            for colliding_col in (
                "_id",
                "_row",
                "node",
                "key",
                "size",
                "score",
                "copies",
                "tokens",
            ):
                table = table.append_column(
                    colliding_col, pa.array(["extra"] * len(rows), pa.string())
                )
            pq.write_table(table, folder / f"{name}.parquet")
        return str(folder)

    return write_corpus


@pytest.fixture
def documents(spark, corpus):
    """Return a factory that builds a documents DataFrame from (id, text, lang, source) tuples."""
    return lambda rows: spark.read.parquet(
        f"{corpus(documents=rows)}/documents.parquet"
    )
