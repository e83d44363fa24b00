import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(medium_dir) -> dict[int, str]:
    """Return the sample document texts keyed by document id."""
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
