"""Shared fixtures for corpus data directories."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def _write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def corpus_with(tmp_path):
    """Provide a factory that writes a corpus and returns its path. Omitted tables are empty."""
    return lambda **tables: _write_tables(tmp_path, **tables)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    languages = ("en", "de", None)
    return _write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (n - 2, text, languages[n % 3]) for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        benchmark=[
            (10, generate_text(1, 12)),
            (9, generate_text(1, 30)),
            (9, "CC by"),
            (None, "word"),
            (3, None),
        ],
        embeddings=[(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (50, [0.0, 0.0])],
    )
