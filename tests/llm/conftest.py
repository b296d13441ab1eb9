import os

import pyarrow.parquet as pq
import pytest

from transitlake.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def documents(sample) -> list[tuple]:
    """Return the sample documents as `(doc_id, text, lang, source)` tuples."""
    table = pq.read_table(f"{sample}/documents.parquet")
    return list(
        zip(*table.select(["doc_id", "text", "lang", "source"]).to_pydict().values())
    )


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
