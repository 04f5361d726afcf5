"""Fixtures providing directories of corpus tables. The edge-case tables contain only synthetic data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def _build_edge_case_tables() -> dict[str, pa.Table]:
    question = generate_text(100, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 150) for seed in (1, 1, 1, 2, 3, 4, 5)),
        generate_text(1, 150) + " Changed.",
        f"{generate_text(6, 40)} {question.upper()} {generate_text(7, 40)}",
        "Write to ann@example.org, or call +1 (555) 010-9999 from 192.0.2.7 about 4111 1111 1111 1111.",
        "BUY!! NOW!! " * 80,
        generate_text(8, 30_000),
        "x" * 20_000,
    ]
    num_docs = len(texts)
    vectors = [[float(i % 7), float(i % 3), 1.0] for i in range(30)]
    vectors += [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [float("-inf"), 1.0, 1.0],
    ]
    return {
        "documents": pa.table(
            {
                "doc_id": range(num_docs),
                "text": texts,
                "lang": [("en", None, "fi")[i % 3] for i in range(num_docs)],
                "source": [
                    ("web", "Web", None, "é", "web")[i % 5] for i in range(num_docs)
                ],
                "n_chars": [text and len(text) or None for text in texts],
                "score": ["extra"] * num_docs,
                "size": ["extra"] * num_docs,
            }
        ),
        "benchmark": pa.table(
            {
                "item_id": [10, 9, 8, 7, None],
                "text": [question, "ONE", None, "?!", "two words"],
            }
        ),
        "labels": pa.table(
            {
                "doc_id": [*range(num_docs), None],
                "quality": [None, *[1] * (num_docs - 4), 0, 1, 0, 1],
            }
        ),
        "embeddings": pa.table(
            {"vec_id": range(0, 50 * len(vectors), 50), "embedding": vectors}
        ),
    }


def _write(output_dir, max_rows: int | None) -> str:
    for name, table in _build_edge_case_tables().items():
        pq.write_table(table.slice(0, max_rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, duplicates, very long texts and extra columns, and return its directory."""
    return _write(tmp_path_factory.mktemp("odd_corpus"), None)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Write empty corpus tables and return their directory."""
    return _write(tmp_path_factory.mktemp("empty_corpus"), 0)


@pytest.fixture(params=["realistic_tables", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the realistic, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
